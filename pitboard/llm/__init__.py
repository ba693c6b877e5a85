"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces a result, including duplicates and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- other columns, regardless of name, are ignored by reports and passed through unchanged by filters.

Nothing else in the library depends on this package.
"""
