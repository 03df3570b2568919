"""Operators that prepare a text corpus for training language models.

All operators handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Per-document operators add columns and keep every row, so null ids and duplicate rows pass
  through. An input column with the same name as an added column is overwritten.
- Cross-document operators return one row per integer ``doc_id`` and read only ``doc_id`` and
  ``text``. Rows with a null id are dropped, and rows that share an id are treated as one document,
  using their maximum ``text`` value.
- Empty input produces an empty result with the usual schema.
"""
