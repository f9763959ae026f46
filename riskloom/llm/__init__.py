"""Corpus preparation for language-model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty, and invalid UTF-8
bytes are treated as replacement characters. Columns added by an operator overwrite input columns of the same name.
"""
