"""Preparing text, page and embedding corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to whole tables. Nothing else in the library imports
this package.
"""
