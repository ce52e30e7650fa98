"""Test helpers: synthetic tables, comparison utilities, and naive reference implementations of library algorithms."""
