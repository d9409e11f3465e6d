"""Preparation of text for training language models, one operator a module.

Nothing else in the library imports this package. Every operator takes and
returns DataFrames; ``queries`` holds the named jobs over stored tables.
"""
