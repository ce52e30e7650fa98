"""Spark SQL expression builders. They take and return SQL strings, so both views and DataFrames can use them."""
