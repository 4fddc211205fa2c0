"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames, and a named
job ``job(spark, tables_dir)`` that applies it to a whole table.  ``wordhash``,
``exchange`` and ``graph`` hold what several operators share.
"""
