"""Column-expression helpers: ids, JSON document parsing, number and text formatting."""
