"""Corpus preparation for language model training: filtering, deduplication, scoring and packing.

All operators take a DataFrame with an integer ``doc_id`` and a ``text``, and follow these rules:

- Null text is treated as empty, texts are never truncated, and empty input yields empty
  output.
- Every input row gets a result, even if its ``doc_id`` is null or duplicated. Rows with the same
  ``doc_id`` and ``text`` get the same result.
- Other columns are never read, regardless of their names.
"""
