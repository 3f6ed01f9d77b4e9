"""Jobs that span crime, waste and green areas."""
