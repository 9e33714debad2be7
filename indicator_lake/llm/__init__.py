"""Operators that prepare text corpora for training language models.

Each module holds one operator that maps DataFrames to DataFrames; ``jobs`` applies them to the
tables of a table folder. ``words``, ``exchange``, ``components`` and ``storage`` are shared
helpers.
"""
