"""Preparation of large text collections for language-model training.

Each module holds one operator: a general interface on DataFrames, and a job
``(spark, base) -> DataFrame`` that applies it to the tables of a folder.
"""
