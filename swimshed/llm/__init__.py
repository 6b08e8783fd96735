"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Each operator returns one row per input row,
with its result columns added. These overwrite input columns of the same name; all other columns pass through
unchanged. Empty input produces empty output. When documents are compared, rows with the same id and text count
as one document, rows with the same id but different text are distinct documents, and null ids sort last.
"""
