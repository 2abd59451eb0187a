"""Preparation of text corpora for training language models: one module per operation.

Every module holds an operator over DataFrames or columns, and a job ``(spark, data_dir) -> DataFrame`` that
applies it to a whole table of a data folder.
"""
