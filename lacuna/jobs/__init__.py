"""Batch jobs that update the state store or write files."""
