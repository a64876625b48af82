"""Generic DataFrame transformations that do not depend on any particular table.

Each is designed for skewed data, where one key or duplicated row may be a third of the input.
Column names that start with an underscore are reserved for the operators' temporary columns.
"""
