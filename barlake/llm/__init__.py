"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Document operators expect the columns ``doc_id`` (an integer) and ``text``.
"""
