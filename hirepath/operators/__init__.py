"""Lazy DataFrame operators over the recruiting tables.

Every function takes DataFrames with the columns of the input schemas (see
``hirepath.sources.schemas``) and returns a DataFrame; nothing here triggers an action.
"""
