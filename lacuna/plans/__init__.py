"""Read-only analyses that take DataFrames and return a DataFrame."""
