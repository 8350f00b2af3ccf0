"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions; ``reports`` holds the
queries that apply them to a folder of tables. Nothing outside this package imports it.
"""
