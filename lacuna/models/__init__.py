"""Models trained on historical gaps."""
