"""Column expressions for cleaning text, parsing HTML and CSV, and applying classification rules."""
