"""Queries that train a model and apply it to held-out data."""
