"""Warehouse jobs and reports.

Each module has two layers. The core logic is in functions that take DataFrames, plus a
``Warehouse`` if they write data. The queries at the end of the module run that logic on a set of
inputs, write to scratch storage and return the result. Queries with the signature
``(spark, inputs)`` accept a data directory or named DataFrames; those with ``(spark, data_dir)``
load files and require a directory.
"""
