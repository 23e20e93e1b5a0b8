"""Operators that prepare text corpora for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise, all operators follow these conventions:

- All input rows and columns are preserved and the output columns are appended. An input column
  with the same name as an output column is replaced; other columns are never read.
- Null text is treated as empty, and text is never truncated.
- Documents are keyed by `doc_id` and `text` together, so ids need not be unique. Null ids sort last.
- Empty input produces an empty result with the same output schema.
"""
