"""Preparation of text corpora for language-model training, on Spark.

Every module holds one operator that takes and returns DataFrames; ``queries`` binds the
operators to the stored tables ``documents``, ``labels`` and ``pages``.
"""
