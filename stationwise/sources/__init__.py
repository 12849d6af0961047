"""Readers and writers for stored tables, CSV and JSON files, and SQL databases."""
