"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follows these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Null and duplicate ``doc_id`` values are allowed. Rows with the same id and text get the same result.
- Other columns are never read. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
- Random values are derived by hashing a seed and the row, so results are deterministic across reruns and task retries.
"""
