"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its own
parameters, and next to it the job that applies it to a folder of tables.
"""
