"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Every operator processes text without truncation, treats
null text as an empty string, and overwrites any input column that has the same name as an output column.
"""
