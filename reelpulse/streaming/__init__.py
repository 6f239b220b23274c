"""Structured Streaming jobs. Each ``*_job`` function creates its outputs and returns a ``Job`` to run."""
