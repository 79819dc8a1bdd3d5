"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Its ``README.md`` describes the operators.

Operators that add columns overwrite existing columns of the same name and preserve all others.
Null text is always treated as an empty string, and empty input produces empty output.
"""
