"""Distributed generation of load-test data of any size, deterministic for a given seed."""
