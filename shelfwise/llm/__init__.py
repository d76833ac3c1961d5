"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``jobs`` applies them
to a folder of source tables.  Documents come as ``doc_id`` and ``text``;
other columns are ignored unless a function says otherwise, so extra columns
of any name are harmless.
"""
