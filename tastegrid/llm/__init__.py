"""Text corpus preprocessing for language-model training.

Each module implements one DataFrame-to-DataFrame operator, and ``jobs`` applies them to named tables. Unless its
docstring says otherwise, every operator handles edge cases the same way:

- Documents have the columns ``doc_id`` and ``text``. Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null id. Empty input gives empty output.
- Other columns pass through. An output column overwrites an input column of the same name; temporary columns never do.
"""
