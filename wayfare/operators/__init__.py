"""Reusable relational steps with no knowledge of flights or trips."""
