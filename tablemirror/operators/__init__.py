"""Transformations from DataFrames to DataFrames. None of them changes a stored table.

Some run a small job when they are called, to refuse bad input or to find the hot keys of a join.
"""
