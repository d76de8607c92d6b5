"""Text corpus preparation for language model training. See this package's README.md for details.

The operators take documents: any DataFrame with an integer ``doc_id`` and a string ``text``.
Nothing else in the library imports this package.
"""
