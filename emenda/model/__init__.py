"""Declarations of object and link types, from which every schema, rule and view is derived."""
