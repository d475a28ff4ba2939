"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames of documents (or vectors);
``jobs`` applies them to the tables of a source folder.
"""
