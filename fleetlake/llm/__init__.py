"""Preparing text for language-model training.

Each module holds one operator that takes a DataFrame of documents and
returns a DataFrame; ``queries`` applies them to the tables of one folder.
"""
