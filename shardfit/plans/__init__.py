"""Ready-to-run jobs: each takes a session and a data folder, returns a DataFrame.

A data folder holds the Parquet tables by name (``<folder>/<table>.parquet``).
Jobs that must write tables (models, traces, quarantines, merged tables,
stream progress) write them under ``spark.checkpoint.dir``.  Where a job's
result can be stated in SQL, the module holds that SQL beside the job as a
constant named ``<JOB>_SQL``; the tests run it in DuckDB over the same tables.
"""
