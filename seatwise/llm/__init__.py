"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read the ``doc_id`` and ``text`` columns. All other columns, regardless of name, are ignored, or passed
through unchanged by operators that return their input rows.
"""
