"""Text corpus preparation for language-model training: scoring, filtering, cleaning and mixing.

The operators take a DataFrame of documents with a ``text`` column. Unless documented otherwise:

* Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
* Null text is treated as empty, and long text is never truncated.
* Other columns pass through. Result columns overwrite input columns of the same name.
* Empty input produces an empty result with the same output schema.
"""
