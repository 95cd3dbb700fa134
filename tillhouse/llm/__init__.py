"""Operators that prepare a text corpus for training language models.

Each document is a row with an integer `doc_id` and a `text` column. Operators that add columns
overwrite existing columns of the same name and preserve all others. Nothing else in the library
imports this package.
"""
