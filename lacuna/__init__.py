"""Detect, track and explain gaps in a data archive's temporal coverage using Spark."""

__version__ = "0.1.0"
