"""The commune dimension referenced by every other table: validation, version history and name resolution."""
