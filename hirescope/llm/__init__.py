"""Operators that prepare a text corpus for training language models, and the queries that apply them."""
