"""Operators that prepare large text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them
to whole tables.  Nothing else in the package depends on this subpackage.
"""
