"""Text corpus preparation for language model training: filter, deduplicate, mix, encode, archive.

Nothing else in the library imports this package. See `queries` for the entry points.
"""
