"""Operators that prepare text and chat tables as training data for language models.

Each module holds one operator over DataFrames; ``queries`` binds them to Parquet tables.
"""
