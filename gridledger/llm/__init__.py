"""Operators that prepare a text corpus for training language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Each operator is a DataFrame
transformation, and the query at the end of its module applies it to a table in a data directory.
Spark handles partitioning, shuffles and joins; within a task, NumPy and Arrow process text in
one-megabyte batches. Nothing else in the library depends on this package.
"""
