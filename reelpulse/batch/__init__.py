"""Batch jobs: each takes its inputs as DataFrames and keeps a stored table up to date."""
