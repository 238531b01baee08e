"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ...) or
vectors. ``queries`` applies them to the tables of a folder.
"""
