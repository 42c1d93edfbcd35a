"""Preparation of text, pages and vectors for training language models.

Nothing outside this subpackage imports it.
"""
