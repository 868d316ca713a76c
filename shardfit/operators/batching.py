"""Shards and batches: the training layout of a table of examples.

Rows are ranked once (``with_position``); shard, rank inside the shard and
batch then follow from closed-form integer arithmetic on the rank and the row
count, so the layout needs no further shuffle and does not depend on how the
input happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.functions import hash_uint32
from shardfit.operators.ranking import with_position


def assign_shards(df: DataFrame, order_by: Sequence[Column | str], shards: int = 2) -> DataFrame:
    """Add ``pos``, ``n`` and ``shard = floor(pos * shards / n)``.

    Shards are contiguous in the ordering and their sizes differ by at most
    one row.
    """
    ranked = with_position(df, order_by, pos="pos", total="n")
    return ranked.withColumn("shard", F.expr(f"CAST((pos * {int(shards)}) div n AS INT)"))


def sequential_batches(
    df: DataFrame,
    order_by: Sequence[Column | str],
    shards: int = 2,
    batch_size: int = 100,
    drop_last: bool = True,
) -> DataFrame:
    """Consecutive ``batch_size``-row batches inside each contiguous shard.

    Adds ``pos``, ``n``, ``shard``, ``rank`` (position inside the shard),
    ``shard_rows`` and ``batch``.  With ``drop_last`` the incomplete last batch
    of every shard is dropped with its rows, so every batch kept is full.
    """
    k, size = int(shards), int(batch_size)
    sharded = assign_shards(df, order_by, shards)
    # first position of shard s is ceil(s * n / k)
    laid = (
        sharded.withColumn("_start", F.expr(f"(CAST(shard AS BIGINT) * n + {k - 1}) div {k}"))
        .withColumn("_end", F.expr(f"((CAST(shard AS BIGINT) + 1) * n + {k - 1}) div {k}"))
        .withColumn("shard_rows", F.col("_end") - F.col("_start"))
        .withColumn("rank", F.col("pos") - F.col("_start"))
        .withColumn("batch", F.expr(f"rank div {size}"))
        .drop("_start", "_end")
    )
    if drop_last:
        laid = laid.where(F.col("batch") < F.expr(f"shard_rows div {size}"))
    return laid


def pack_batches(batched: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """One row per batch holding aligned arrays of ``order`` and ``cols``.

    Only one batch (a bounded number of rows) is ever collected into a row.
    """
    packed = batched.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(order, *cols))).alias("_rows")
    )
    return packed.select(
        *keys, *[F.col(f"_rows.{c}").alias(c) for c in (order, *cols)]
    )


def batch_moments(batched: DataFrame, keys: Sequence[str] = ("shard", "batch"),
                  first: str | None = "point_id") -> DataFrame:
    """Per batch: n and the means of x, y, x², xy and y².

    These five numbers fix a gradient step and the batch loss exactly, so the
    rows never have to be revisited while training.
    """
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.avg(F.col("x") * F.col("x")).alias("mean_xx"),
        F.avg(F.col("x") * F.col("y")).alias("mean_xy"),
        F.avg(F.col("y") * F.col("y")).alias("mean_yy"),
    ]
    if first:
        aggs.insert(1, F.min(first).alias(f"first_{first}"))
    return batched.groupBy(*keys).agg(*aggs)


def shuffled_batches(
    df: DataFrame,
    key: str,
    epochs: int,
    seed: int = 42,
    batch_size: int = 100,
    drop_last: bool = True,
) -> DataFrame:
    """A fresh seeded shuffle of ``df`` every epoch, cut into batches.

    Epoch ``e`` orders rows by ``(md5-uniform of 'seed:e:key', key)``; positions
    run on across epochs, so a batch can span an epoch's end.  Adds ``epoch``,
    ``position`` (over all epochs) and ``batch``; an incomplete final batch is
    dropped when ``drop_last``.
    """
    exploded = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    keyed = exploded.withColumn("_u", hash_uint32(F.lit(seed), F.col("epoch"), F.col(key)))
    ranked = with_position(keyed, ["epoch", "_u", key], pos="position", total="_total")
    out = ranked.withColumn("batch", F.expr(f"position div {int(batch_size)}"))
    if drop_last:
        out = out.where(F.col("batch") < F.expr(f"_total div {int(batch_size)}"))
    return out.drop("_u", "_total")
