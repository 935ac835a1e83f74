"""Readers for typed tables, CSV exports and raw lines."""
