"""Readers that parse raw tables, messages, catalog responses and requests into typed rows."""
