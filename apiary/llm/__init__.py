"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to the tables ``documents``, ``labels``, ``embeddings``, ``conversations`` and
``pages``.  Nothing else in the package imports this one.
"""
