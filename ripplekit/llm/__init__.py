"""Operators that prepare text corpora for training language models.

Each module takes and returns DataFrames; ``queries`` binds the operators to
the tables of a data folder.
"""
