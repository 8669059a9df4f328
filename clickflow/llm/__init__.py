"""Operators that prepare training data for language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables ``documents``, ``pages`` and ``embeddings``.
"""
