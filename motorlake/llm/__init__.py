"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only their documented
columns, so other columns can have any name. Null text is treated as empty, and an empty corpus gives an empty result.
"""
