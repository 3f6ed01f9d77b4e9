"""Readers and writers for input tables, raw file directories, published formats and incremental tables."""
