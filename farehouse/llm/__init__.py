"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators ignore
columns they do not reference, and output columns overwrite input columns of the same name.
"""
