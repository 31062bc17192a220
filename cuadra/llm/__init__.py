"""Operators for preparing language-model training data.

Each module holds one operator as a function of DataFrames; ``queries`` binds
them to the tables of a source folder. Nothing outside this package imports it.
"""
