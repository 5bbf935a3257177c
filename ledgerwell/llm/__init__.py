"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames. Texts are always read whole; a
null text counts as empty unless a docstring says otherwise.
"""
