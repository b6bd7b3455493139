"""Text preprocessing for language-model training: deduplication, filtering, mixing, packing and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and processes the full text of
every row. Nothing else in the library depends on this package.

All operators handle edge cases as follows, unless documented otherwise:

- A null text is treated as empty. It stays null in rows that are passed through.
- A null ``doc_id`` does not cause a row to be dropped. Null ids sort last when breaking ties.
- Rows with the same id and text are duplicates of one document. Reports give each duplicate the same result.
- Rows with the same id and different texts are distinct documents. A hash of the text is the tie-breaker.
- Other columns are never read or overwritten, regardless of name. Reports omit them; filters preserve them.
- Long texts are never truncated. Tasks process batches of about a megabyte, but always at least one full text, and
  their arrays use roughly 10 to 20 times the input size in memory.
- An empty table produces an empty result with the usual schema.
"""
