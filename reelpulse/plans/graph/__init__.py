"""Queries that load, maintain and analyse the friend graph."""
