"""Column expressions for collection ids, timestamps and JSON strings."""
