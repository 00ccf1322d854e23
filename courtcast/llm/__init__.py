"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Operators read only the columns they
specify, so extra input columns have no effect, regardless of their names. Offsets are zero-based,
end-exclusive and measured in code points.
"""
