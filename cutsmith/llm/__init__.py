"""Prepare text corpora for language model training: extract, filter, scan, deduplicate, tokenize and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. When input columns are passed through,
an output column overwrites any input column of the same name. Nothing else in the library depends on this package.
"""
