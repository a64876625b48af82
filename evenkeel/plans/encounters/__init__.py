"""Readings from a wearable device that measures the distance to the nearest person."""
