"""Operators that prepare a text corpus for training language models.

Operators read the ``doc_id`` and ``text`` columns of a DataFrame. Unless documented otherwise, each returns every
input row, including duplicates, and adds its output columns, replacing input columns of the same name. Null text is
treated as empty, long texts are never truncated, and empty input produces an empty result.

Nothing else in the library depends on this package.
"""
