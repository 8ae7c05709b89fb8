"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames; `jobs` applies the operators to a
folder of tables. Nothing else in the library depends on this package.
"""
