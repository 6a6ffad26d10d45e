"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to a folder of tables.
"""
