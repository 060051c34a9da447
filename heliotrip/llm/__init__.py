"""Operators that prepare a text corpus for training language models.

The input is a DataFrame of documents with an integer `doc_id` and a string `text`. Operators that filter or edit
documents pass extra columns through regardless of name; the others ignore them. Empty input produces empty
output. Texts are never truncated, so a task needs tens of bytes of memory per byte of its longest text.

Nothing else in the library depends on this package.
"""
