"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames; :mod:`haulage.llm.jobs`
applies them to a folder of corpus tables.
"""
