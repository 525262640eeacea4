"""Readers: typed tables, delivered CSV lines and lookup files."""
