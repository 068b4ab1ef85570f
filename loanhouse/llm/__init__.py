"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Both may
contain nulls and duplicates. Null text is treated as empty, invalid UTF-8 bytes become U+FFFD, and
texts are never truncated. See each operator's docstring for other edge cases.

Nothing else in the library imports this package.
"""
