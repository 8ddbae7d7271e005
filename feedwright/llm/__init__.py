"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, null text is treated as empty, ids may be null or duplicated, each input row produces one
output row, an empty corpus produces an empty result, and extra columns are ignored regardless of name.
Functions that filter or rewrite a corpus preserve its columns.
"""
