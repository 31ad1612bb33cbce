"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and the
table query that applies it to a folder of tables.
"""
