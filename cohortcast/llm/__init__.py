"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operation: a function from DataFrames to a DataFrame,
with its rules as parameters.  ``queries`` applies each of them to a folder of
tables.
"""
