"""Table schemas, readers, writers and job output directories."""
