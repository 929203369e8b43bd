"""Corpus preparation for language-model training on Spark.

Each module holds one operator over DataFrames of texts. ``jobs`` applies them
to the tables of a folder, with the parameters meant for production.
"""
