"""Preparing text corpora for language-model training.

Every module holds one operator that takes DataFrames, and one job that reads
the ``documents`` table (and ``labels`` or ``benchmark``) of a folder and
applies the operator to all of it.
"""
