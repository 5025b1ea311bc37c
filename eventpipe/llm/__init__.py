"""Operators that turn a corpus of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` or
``source``. All columns are nullable, duplicate ids and rows are allowed, and extra columns may have
any name. Null text is treated as empty. Operators that report on documents return one row per input
row and ignore extra columns; those that filter or rewrite documents pass extra columns through
unchanged. Empty input produces an empty result.
"""
