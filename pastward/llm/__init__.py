"""Operators that prepare text corpora for training language models.

Each module implements one operator. Unless documented otherwise, operators read the `doc_id` and `text` columns and
ignore all others, regardless of name. The rest of the library does not depend on this package.
"""
