"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the query that applies it to
a folder of tables. :mod:`vellum.llm.text` and :mod:`vellum.llm.tables` hold
what they share.
"""
