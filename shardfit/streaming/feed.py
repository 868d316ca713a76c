"""Streams over the arrival feed and the worker trace.

* ``upsert_feed``: merge arriving rows into a table keyed by (batch_id, row_no)
  where the first delivery wins and redeliveries change nothing;
* ``score_feed``: mean squared error of a fixed model per batch, over the
  first delivery of each row;
* ``trace_progress``: per-run progress from trace lines, late lines included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.functions import is_finite
from shardfit.operators.runs import LINE_COLUMNS, final_line_struct
from shardfit.sources.buckets import BucketedTable
from shardfit.sources.versioned import VersionedTable
from shardfit.streaming.runner import drain

KEY = ["batch_id", "row_no"]
FEED_COLUMNS = ["batch_id", "row_no", "producer", "x", "y", "produced_at", "arrived_at"]


def delivery_order() -> Column:
    """Earliest arrival first; ties to the smallest producer, x, then y, nulls last."""
    return F.struct(
        F.col("arrived_at"), F.col("producer"),
        F.col("x").isNull(), F.col("x"), F.col("y").isNull(), F.col("y"),
    )


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per (batch_id, row_no): its first delivery.

    ``min_by`` is an ordinary aggregate, so copies of a hot key collapse in
    the partial aggregate before the shuffle.
    """
    best = rows.select(
        *KEY, F.struct(*[F.col(c) for c in FEED_COLUMNS if c not in KEY]).alias("_r"),
        delivery_order().alias("_o"),
    ).groupBy(*KEY).agg(F.min_by("_r", "_o").alias("_r"))
    return best.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS if c not in KEY])


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "batch_id", "row_no", "producer", F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"), "produced_at", "arrived_at",
    )


BUCKET = 1000
"""Neighbouring batches that are stored together; a batch has 100 rows at most."""


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.floor(F.col("batch_id") / BUCKET))


def _merged_feed(stream: DataFrame, state_dir: str) -> BucketedTable:
    """Drain the feed into the keyed table; the first delivery of each row wins."""
    typed = _typed(stream)
    table = BucketedTable(stream.sparkSession, f"{state_dir}/table", typed.schema)
    pick = lambda rows: _bucketed(first_deliveries(rows))
    drain(typed, lambda df, epoch: table.merge(epoch + 1, _bucketed(df), pick), f"{state_dir}/_stream")
    return table


def upsert_feed(stream: DataFrame, state_dir: str) -> DataFrame:
    """Drain the feed stream into the keyed batch table and return that table.

    Batches arrive nearly in order, so a micro-batch rewrites the newest buckets
    and those of its late rows.  The table itself tells which delivery came first;
    the stream keeps no other state.
    """
    return _merged_feed(stream, state_dir).read().select(*FEED_COLUMNS)


def score_feed(stream: DataFrame, state_dir: str, weight: float, bias: float) -> DataFrame:
    """Per batch: n and mean squared error of ``weight·x + bias`` on first deliveries.

    Arriving rows go into the keyed table first.  Once all that is there has been
    merged, the batches of changed buckets are scored, each of them once.
    """
    table = _merged_feed(stream, state_dir)
    e = F.lit(float(weight)) * F.col("x") + F.lit(float(bias)) - F.col("y")
    schema = T._parse_datatype_string("batch_id bigint, n bigint, mse double")
    scores = BucketedTable(stream.sparkSession, f"{state_dir}/scores", schema)
    fresh = table.read(since=scores.version()).where(is_finite("x") & is_finite("y"))
    fresh = fresh.groupBy("bucket", "batch_id").agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"))
    scores.merge(table.version(), fresh)
    return scores.read().drop("bucket")


def trace_progress(stream: DataFrame, state_dir: str) -> DataFrame:
    """Per run from a trace-line stream: distinct lines, last step and time, latest loss.

    Two stateful streaming aggregates keep per-run state in their checkpoints:
    one over raw lines (latest logged_at), one over lines deduplicated by the
    stream's own state store (counts, last step, the final line's loss).
    """
    spark = stream.sparkSession
    times = VersionedTable(spark, f"{state_dir}/times")
    lines = VersionedTable(spark, f"{state_dir}/lines")

    def keep(table: VersionedTable):
        def handle(df: DataFrame, epoch: int) -> None:
            if not table.has(epoch + 1):
                table.write_version(epoch + 1, df)

        return handle

    raw = stream.groupBy("run_id").agg(F.max("logged_at").alias("last_logged_at"))
    drain(raw, keep(times), f"{state_dir}/_times", output_mode="complete")
    distinct = stream.dropDuplicates(LINE_COLUMNS).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("global_step").alias("last_step"),
        F.max_by("loss", final_line_struct()).alias("latest_loss"),
    )
    drain(distinct, keep(lines), f"{state_dir}/_lines", output_mode="complete")
    a, b = lines.read(), times.read()
    if a is None or b is None:
        return spark.createDataFrame(
            [], "run_id bigint, lines bigint, last_step bigint, last_logged_at timestamp, latest_loss double")
    return a.join(b, "run_id").select("run_id", "lines", "last_step", "last_logged_at", "latest_loss")
