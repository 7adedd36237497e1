"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of documents; ``jobs`` applies
them to the tables of a data folder. Operators read only the columns that they
name, so further columns of any name are allowed.
"""
