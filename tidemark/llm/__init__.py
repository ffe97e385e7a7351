"""Preparation of large text corpora for language-model training.

Every module holds one operation: a general function over DataFrames and a
``*_job(spark, root)`` function that applies it to a whole table.
"""
