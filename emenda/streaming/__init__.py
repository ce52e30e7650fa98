"""Streaming jobs. Each starts a Structured Streaming query that incrementally maintains warehouse tables.

Edits never expire and rows may arrive arbitrarily late, so watermarks cannot be used to drop data. Job state is
therefore stored in tables and published together with the output in one commit per micro-batch. A batch writes only
the rows it changes. Results are independent of arrival order, batch boundaries, duplicate rows and restarts.
"""
