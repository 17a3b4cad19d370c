"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames with its own options, and a job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table of a data
folder.  Other packages of the library do not depend on this one.
"""
