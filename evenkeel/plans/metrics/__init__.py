"""Metric readings stored as ``NAME VALUE`` text lines, where lower values are better."""
