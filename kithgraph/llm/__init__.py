"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns a DataFrame. A document table requires an integer
`doc_id` column and a `text` column; some operators also read `lang` and `source`. All operators
handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- Every row is a separate document, even if its `doc_id` is null or duplicated. A repeated row
  therefore counts as a duplicate of the first.
- When selecting one of several documents, the lowest `doc_id` is kept, with nulls ordered last.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that return them pass them through unchanged,
  except that an output column overwrites an input column of the same name.

Words, shingles, lines and phrases are compared by 64-bit hashes.
"""
