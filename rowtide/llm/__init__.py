"""Text corpus preparation for language model training: filtering, deduplication, tokenization and search.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- every input row produces one output row, including duplicate rows and rows with a null id;
- empty input produces empty output;
- when input columns are preserved, an output column overwrites any input column of the same name.
"""
