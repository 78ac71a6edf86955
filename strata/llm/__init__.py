"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and the query that applies it to the
landed ``documents`` or ``pages`` table.
"""
