"""Operators that prepare large text and vector collections for language-model training.

Each module holds one operator with its general interface and a query function
taking ``(spark, root)`` that applies it to a whole table under ``root``.
"""
