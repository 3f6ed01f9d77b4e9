"""Stored data portal pages, their links and the data files they reference."""
