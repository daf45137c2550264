"""Operators that prepare a document corpus for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Both may contain duplicates and nulls. Operators
that add columns overwrite existing columns of the same name and preserve the rest. Nothing else in the library
depends on this package.
"""
