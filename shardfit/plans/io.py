"""Small helpers for jobs that write their result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardfit.session import new_run_dir


def run_folder(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    Reading back the written table cuts the lineage: later work, and retries
    after a lost executor, start from durable files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def rows_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A DataFrame from a handful of result rows computed on the driver."""
    return spark.createDataFrame(rows, schema)
