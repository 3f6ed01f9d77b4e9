"""Domain-agnostic DataFrame transformations, independent of the crime, waste and green area datasets."""
