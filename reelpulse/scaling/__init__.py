"""Utilities for handling data skew, where one key holds a large share of the rows."""
