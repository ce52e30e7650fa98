"""Data sources and sinks: input files with fixed schemas, and the stored tables of a namespace."""
