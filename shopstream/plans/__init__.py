"""Batch jobs and reports, each a function of ``(spark, base)``.

``base`` is the folder holding the input tables.  Jobs that keep tables
write them under the session's checkpoint root (``spark.checkpoint.dir``)
and return the table read back.  Where a result can be stated in plain SQL,
the module keeps that SQL beside the query as a ``*_SQL`` constant; it runs
on DuckDB over the same tables and serves as an independent check.
"""
