"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames.
"""
