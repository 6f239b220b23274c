"""Queries that decode, validate, merge and export the raw data."""
