"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``runs`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""
