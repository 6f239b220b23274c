"""Buzz queries: batch over the archive, and streaming over a replay of the interaction feed."""
