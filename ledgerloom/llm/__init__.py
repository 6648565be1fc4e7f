"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* Texts are never truncated, and null text is treated as an empty string.
* There is one output row per input row. A null ``doc_id`` is a valid id and sorts first, and duplicate rows
  get identical results.
* Reports select only the columns they need, so extra columns cannot cause name collisions. Filters preserve the
  input columns.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
