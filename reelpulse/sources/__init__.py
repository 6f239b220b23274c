"""Readers for stored tables, message feeds, graph exports and uploaded files."""
