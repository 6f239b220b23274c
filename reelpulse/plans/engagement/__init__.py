"""Engagement metric queries for reels, users and surfaces."""
