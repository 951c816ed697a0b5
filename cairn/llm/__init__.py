"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one job of
``(spark, sf_dir)`` that applies it to the whole ``documents`` table.
"""
