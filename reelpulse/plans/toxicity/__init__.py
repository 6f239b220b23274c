"""Comment toxicity queries: batch over the archive, and streaming over a replay of the comments."""
