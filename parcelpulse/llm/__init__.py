"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies the operators
to the tables of a data folder. Nothing else in the library imports this package.
"""
