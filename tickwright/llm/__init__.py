"""Operators that prepare text, pages and embeddings for training language models.

Nothing else in the library imports this package.  Every operator takes DataFrames and column
names and ignores other columns; `jobs` applies them to stored tables.
"""
