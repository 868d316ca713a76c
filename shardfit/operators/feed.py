"""Arrival-feed validation: deliveries, completeness and lateness per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.functions import is_finite


def later_minimum(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the minimum of ``value`` over rows with a larger ``order``.

    Rows are range-partitioned on ``order`` and pinned with a checkpoint; the
    minimum of every partition (one number each) goes to the driver, which
    forms the minimum over all later partitions; a window inside each
    partition covers the rest.  No single task sees all rows.
    """
    spark = df.sparkSession
    k = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(k, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    mins = sorted((int(r[0]), r[1]) for r in ranged.groupBy("_part").agg(F.min(value)).collect())
    after = {}
    running = None
    for part, m in reversed(mins):
        after[part] = running
        running = m if running is None else min(running, m)
    tail = spark.createDataFrame([(p, after[p]) for p, _ in mins], f"_part int, _after {df.schema[value].dataType.simpleString()}")
    w = Window.partitionBy("_part").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.min(value).over(w))
    # one row per range partition: bounded by ``k``
    return within.join(F.broadcast(tail), "_part", "left").select(
        *df.columns, F.least(F.col("_within"), F.col("_after")).alias(out)
    )


def batch_report(feed: DataFrame, rows_per_batch: int = 100) -> DataFrame:
    """Per batch_id: deliveries, rows, usable rows, first arrival, complete, late."""
    usable = is_finite("x") & is_finite("y")
    per_row = feed.groupBy("batch_id", "row_no").agg(
        F.count(F.lit(1)).alias("_d"), F.max(usable.cast("int")).alias("_u"), F.min("arrived_at").alias("_a")
    )
    per_batch = per_row.groupBy("batch_id").agg(
        F.max("_d").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("rows"),
        F.sum("_u").cast("bigint").alias("usable_rows"), F.min("_a").alias("first_arrival"),
    )
    dated = later_minimum(per_batch, "batch_id", "first_arrival", "_later")
    return dated.select(
        "batch_id", "deliveries", "rows", "usable_rows", "first_arrival",
        (F.col("usable_rows") == rows_per_batch).alias("complete"),
        F.coalesce(F.col("_later") < F.col("first_arrival"), F.lit(False)).alias("late"),
    )
