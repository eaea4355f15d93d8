"""Column expressions for JSON values, timestamps, archive paths and binary formats."""
