"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and the query that applies it
to the ``documents``, ``embeddings`` or ``conversations`` table of a folder.
Nothing outside this package imports it.
"""
