"""Operators that turn raw text, web pages and embeddings into training data.

Each module holds one operator with its own general interface; ``jobs`` binds
the operators to the tables ``documents``, ``pages``, ``embeddings`` and
``labels`` with production parameters.
"""
