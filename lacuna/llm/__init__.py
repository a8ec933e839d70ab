"""Operators that prepare a text corpus for training language models."""

from lacuna.workers import register_pickle_by_value

register_pickle_by_value(__name__)
