"""Operators that prepare documents for language-model training.

Each module holds one operator. An operator takes a DataFrame of documents
and returns it with one struct column of its own added (named by the ``out``
argument), so further columns of the input never clash with its results.
Texts are processed whole; a null text counts as empty.
"""
