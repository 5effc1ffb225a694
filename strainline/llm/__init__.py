"""Text corpus preprocessing for language model training: scanning, filtering, mixing, tokenizing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- reports return one row per input row, including duplicate rows and null or duplicate ids;
- extra columns, regardless of name, are ignored by reports and preserved by filters;
- empty input produces an empty result with the usual schema.
"""
