"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator as a function on DataFrames; ``queries`` applies
them to the tables of a corpus folder.
"""
