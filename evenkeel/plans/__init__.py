"""Transformations, queries and jobs, organised by domain.

Every domain has the same layout, with its logic in DataFrame-to-DataFrame functions.
``queries`` applies that logic to a directory of Parquet tables, and ``jobs`` to raw files and
output paths. ``sql`` provides a simple reference implementation of each query for the tests.
"""
