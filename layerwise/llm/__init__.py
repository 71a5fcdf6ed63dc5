"""Preparing text corpora for language-model training.

Every operator takes a DataFrame and the names of its id and text columns,
reads only those, and returns columns of its own, so other columns of the
input never clash. ``*_job`` functions apply an operator to a folder of source
tables. Text is always processed whole.
"""
