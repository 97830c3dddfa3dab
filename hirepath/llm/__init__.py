"""Preparing text corpora for training language models: each module is one operator.

The operators take a DataFrame with an id and a text column and never read other columns, so
extra columns of any name are harmless. Null texts count as empty unless a module says otherwise.
"""
