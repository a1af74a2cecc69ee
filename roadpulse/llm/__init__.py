"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents (or vectors) and returns a
DataFrame; `queries` applies them to the tables of a folder.
"""
