"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator: a function from DataFrame to DataFrame that a
pipeline can call with its own parameters, and a thin query over the tables of
a data folder.
"""
