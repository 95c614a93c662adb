"""Built-in jobs that run on a directory of input tables.

A job is a function of ``(spark, data_dir)`` that calls library functions with preset parameters
and returns their result. The available input tables are listed in :mod:`tagtide.sources.tables`.
Jobs that write output also take ``out_dir``, which defaults to a new directory under the shared
checkpoint directory. Existing stores and receipts in ``out_dir`` are reused and streams are
resumed; other output is never overwritten.

The ``sql`` directory has equivalent DuckDB queries for most jobs, used as a reference in tests.
"""
