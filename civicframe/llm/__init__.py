"""Operators that prepare a text corpus for training language models.

They take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- text is processed in full, without truncation;
- null text is treated as an empty string, and a null ``doc_id`` sorts last;
- extra columns pass through, but an output column overwrites any input column with the same name.

Nothing else in the library depends on this package.
"""
