"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a
folder.  Operators take DataFrames and parameters, read only the columns they
name, and give nulls, empty texts and repeated rows the results their
docstrings state.
"""
