"""Prepare a text corpus for training language models: archive, filter, deduplicate, mix and tokenize it.

Operators select only the columns they need and return their own, so extra input columns never cause
name collisions. Filters preserve the input columns. Nothing else in the library imports
this package.
"""
