"""DataFrame-to-DataFrame operators for any declared type. None of them writes a table."""
