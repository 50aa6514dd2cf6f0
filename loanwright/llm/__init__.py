"""Preparation of text corpora for language-model training: filters, deduplication, tokens, packing.

Every operator takes DataFrames and parameters and returns a DataFrame. `queries` applies
them to a folder of tables.
"""
