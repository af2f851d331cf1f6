"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Each input row produces one output row, including duplicates. Empty input yields empty output.
- Null text is treated as empty, and text is never truncated.
- Null ``doc_id`` values are preserved. Ids need not be unique: texts sharing an id are evaluated independently.
- Other columns are ignored regardless of name. Document filters pass them through unchanged.
"""
