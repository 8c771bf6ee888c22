"""Operators that prepare text, chats, pages and vectors for training language models.

Each module holds one operator as plain functions over DataFrames, and beside
it the job that applies the operator to a folder of tables.  Nothing outside
this package depends on it.
"""
