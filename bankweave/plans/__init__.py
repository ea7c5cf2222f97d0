"""Batch jobs and reports on the bank data.

Each module defines its logic as functions of DataFrames and storage locations, followed by its queries: functions of
``(spark, data_dir)`` that run the logic on a directory of the tables in ``bankweave.sources.tables``. Where a query
can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
