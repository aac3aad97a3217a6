"""Preparation of text corpora for language-model training.

Every operator takes a documents table (an id, a text and, where it matters,
a source column) and returns a DataFrame.  ``jobs`` applies them to the
``documents`` table of a catalog folder.
"""
