"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with `doc_id` and `text` columns, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 as U+FFFD. Texts are never truncated.
- Null ids, duplicate ids and duplicate rows are allowed. Each row is treated as a separate document.
- Operators that add columns overwrite existing columns of the same name and pass all others through.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
