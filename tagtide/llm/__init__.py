"""Text corpus preprocessing for language model training.

The operators take a *documents* DataFrame with an integer ``doc_id`` column and a ``text``
column. Unless documented otherwise, they all follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces its own result, including duplicates and rows with a null ``doc_id``.
- Columns that an operator does not use are ignored, regardless of their names. Operators that
  filter or edit documents pass those columns through unchanged.
- An empty input produces an empty result with the usual output schema.

Nothing else in Tagtide depends on this subpackage.
"""
