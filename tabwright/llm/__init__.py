"""Corpus preparation for language model training: filtering, deduplication, packing and output.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Both may contain nulls or
duplicates; each operator documents how it handles them. Other columns never affect the result. Operators that
add columns overwrite existing columns of the same name and pass the rest through.
"""
