"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function on DataFrames; ``queries`` applies them
to whole tables.
"""
