"""Preparing training data for language models: scoring, de-duplication,
decontamination, tokenizing, packing, sharding, search and chat formatting.

Each module holds one operator over DataFrames and a job `(spark, folder)` that
applies it to the tables of a dataset folder.
"""
