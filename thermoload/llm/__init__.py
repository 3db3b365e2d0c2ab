"""Preparing text and embedding corpora for training language models.

Every module holds one operator that takes DataFrames and returns DataFrames,
and a thin query over a folder of Parquet tables.  Nothing else in the
library imports this package.
"""
