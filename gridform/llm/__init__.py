"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies every operator
to a whole table with production settings.
"""
