"""Storage layer for scratch tables, versioned state and named text files."""
