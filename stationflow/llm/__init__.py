"""Preparing text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to a folder of tables. Nothing outside this package
imports it.
"""
