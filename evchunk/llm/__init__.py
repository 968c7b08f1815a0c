"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator: a general function over DataFrames, and a query
that applies it to the ``documents``, ``pages``, ``embeddings`` or
``conversations`` table of a folder.
"""
