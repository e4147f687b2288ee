"""Readers and writers for tables, crawler exports, dictionaries and models."""
