"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with `doc_id` (integer) and `text` columns. Other columns are
ignored unless documented otherwise, and null text is treated as an empty string.
"""
