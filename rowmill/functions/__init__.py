"""Column expressions for variable-length rows, strict numeric parsing, text and vectors."""
