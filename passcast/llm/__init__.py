"""Preparation of text and vector data for training language models.

Each module holds one operator on DataFrames.  ``queries`` applies the
operators to whole tables of a folder; the corpus pipeline chains five of them.
"""
