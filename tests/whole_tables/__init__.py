"""Validate every query on a full dataset against its SQL statement, a reference implementation or held-out data."""
