"""Shared test utilities: assertions, table builders and pure-Python reference parsers."""
