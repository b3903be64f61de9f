"""Operators that prepare text corpora for training language models: near-duplicate groups, quality
rules and classifiers, language identification, line and passage de-duplication, URL filters,
subword encoding and sequence packing.

Operators take DataFrames with column names and return one row per input item. ``jobs`` applies them
to the tables of a folder.
"""
