"""Laptop store pipelines: inventory, sale offers, and prices derived from similar offers."""
