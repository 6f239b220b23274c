"""Engagement and moderation analytics for a short-video service, on PySpark."""

__version__ = "0.1.0"
