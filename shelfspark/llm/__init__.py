"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame transform and a thin ``query_<name>(spark, root)``
that applies it to the tables stored below ``root``. Nothing else in the library imports this package.
"""
