"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator: a function with its own general interface and
a thin job of ``(spark, data_dir)`` that applies it to the ``documents`` or
``embeddings`` table.
"""
