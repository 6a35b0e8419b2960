"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a table of texts; ``jobs`` applies them to
the stored tables.
"""
