"""Linear trainers over batch moments: synchronous, data-parallel and asynchronous.

All three turn batch moments into affine step maps (``schedule``) and never
revisit the example rows.  What they differ in is which maps are chained:

* synchronous sharded minibatch: one map per global step, shards in turn;
* data-parallel (local steps, then a row-weighted average): per round, the
  average of each shard's composed local steps;
* asynchronous: per tick every worker reads the same shared model, computes
  its step from it, and the updates land one after another, so all but the
  first are stale by the others' writes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.operators import schedule
from shardfit.operators.schedule import MAP_COLS


def batch_counts(moments: DataFrame) -> dict:
    """Full batches per shard (one small row per shard reaches the driver)."""
    rows = moments.groupBy("shard").agg(F.count(F.lit(1)).alias("nb")).collect()
    return {int(r["shard"]): int(r["nb"]) for r in rows}


def sync_step_maps(
    spark: SparkSession, moments: DataFrame, counts: dict, lr: float, first_step: int, last_step: int
) -> DataFrame:
    """One affine map per global step of the synchronous cyclic schedule."""
    steps = schedule.cyclic_steps(spark, counts, first_step, last_step)
    return steps.join(moments, ["shard", "batch"]).select(
        "t", "shard", "batch", "local_step",
        "mean_x", "mean_y", "mean_xx", "mean_xy", "mean_yy",
        *schedule.step_map_columns(lr),
    )


def fit_sync(
    spark: SparkSession,
    moments: DataFrame,
    lr: float,
    steps: int,
    weight0: float = 0.0,
    bias0: float = 0.0,
    first_step: int = 0,
    block: int = 4096,
    trace_path: str | None = None,
):
    """Synchronous sharded minibatch descent from ``first_step`` to ``steps``.

    Returns ``(weight, bias, last_loss)``: ``last_loss`` is the batch loss
    before the final update.  With ``trace_path`` the per-update history
    ``shard, local_step, step, loss, weight, bias`` is written there.
    """
    counts = batch_counts(moments)
    if not any(v > 0 for v in counts.values()):
        raise ValueError("no full batch to train on")
    if steps <= first_step:
        return float(weight0), float(bias0), None
    maps = sync_step_maps(spark, moments, counts, lr, first_step, steps).persist()
    try:
        starts, (w, b) = schedule.run_maps(maps, "t", weight0, bias0, block)
        last_block = (steps - 1) // block
        tail = schedule.replay(maps.where(F.expr(f"t div {block}") == last_block), "t",
                               starts, block, extra=["shard", "local_step"])
        last = tail.orderBy(F.col("t").desc()).limit(1).collect()[0]
        if trace_path:
            replayed = schedule.replay(maps, "t", starts, block, extra=["shard", "local_step"])
            replayed.select(
                F.col("shard").cast("int"),
                F.col("local_step").cast("long"),
                (F.col("t") + 1).cast("long").alias("step"),
                "loss", "weight", "bias",
            ).write.parquet(trace_path)
        return w, b, float(last["loss"])
    finally:
        maps.unpersist()


def fit_data_parallel(
    spark: SparkSession,
    moments: DataFrame,
    lr: float,
    local_steps: int,
    rounds: int,
    batch_size: int = 100,
    weight0: float = 0.0,
    bias0: float = 0.0,
    first_round: int = 0,
):
    """Local steps per shard, then a row-weighted average, from round ``first_round`` up to ``rounds``.

    Shard ``s`` makes its k-th update overall (across rounds) on its batch
    ``k mod nb_s``; its weight in the average is its rows in full batches.
    Returns a list of ``(round, step, weight, bias)``.
    """
    counts = {s: nb for s, nb in batch_counts(moments).items() if nb > 0}
    if not counts:
        raise ValueError("no full batch to train on")
    shard_ids = sorted(counts)
    total = float(sum(counts[s] * batch_size for s in shard_ids))
    nb_map = F.create_map(*[x for s in shard_ids for x in (F.lit(s), F.lit(counts[s]))])
    share = F.create_map(*[x for s in shard_ids for x in (F.lit(s), F.lit(counts[s] * batch_size / total))])
    k = F.col("id")
    local = spark.range(int(first_round) * int(local_steps), int(rounds) * int(local_steps)).select(
        k.alias("k"), F.explode(F.array(*[F.lit(s) for s in shard_ids])).alias("shard")
    ).select(
        "k", "shard",
        (F.col("k") % F.element_at(nb_map, F.col("shard")).cast("long")).alias("batch"),
        F.expr(f"k div {int(local_steps)}").alias("round"),
    )
    maps = local.join(moments, ["shard", "batch"]).select(
        "k", "shard", "round", *schedule.step_map_columns(lr)
    )
    composed = maps.groupBy("shard", "round").applyInPandas(
        _compose_group("k"), _GROUP_SCHEMA
    )
    weight = F.element_at(share, F.col("shard"))
    averaged = composed.groupBy("round").agg(
        *[F.sum(F.col(c) * weight).alias(c) for c in MAP_COLS]
    )
    rows = sorted((r.asDict() for r in averaged.collect()), key=lambda r: r["round"])
    theta = np.array([float(weight0), float(bias0), 1.0])
    out = []
    for r in rows:
        m = np.array([[r["a11"], r["a12"], r["a13"]], [r["a21"], r["a22"], r["a23"]], [0.0, 0.0, 1.0]])
        theta = m @ theta
        step = (int(r["round"]) + 1) * int(local_steps) * len(shard_ids)
        out.append((int(r["round"]), step, float(theta[0]), float(theta[1])))
    return out


def fit_async(
    spark: SparkSession,
    moments: DataFrame,
    lr: float,
    steps: int,
    weight0: float = 0.0,
    bias0: float = 0.0,
    block: int = 4096,
):
    """Workers race on one shared model; returns ``(updates, weight, bias)``.

    Tick ``j``: every worker with a full batch reads the shared (w, b), takes
    its batch ``j mod nb`` (advancing and wrapping), and writes
    ``θ ← θ − lr·g(θ_read)``; the writes of one tick land in shard order.
    The shared counter stops at ``steps`` updates.
    """
    counts = {s: nb for s, nb in batch_counts(moments).items() if nb > 0}
    if not counts:
        raise ValueError("no full batch to train on")
    shard_ids = sorted(counts)
    k = len(shard_ids)
    ticks = -(-int(steps) // k)
    nb_map = F.create_map(*[x for s in shard_ids for x in (F.lit(s), F.lit(counts[s]))])
    order = F.create_map(*[x for i, s in enumerate(shard_ids) for x in (F.lit(s), F.lit(i))])
    ticks_df = spark.range(0, ticks).select(
        F.col("id").alias("tick"), F.explode(F.array(*[F.lit(s) for s in shard_ids])).alias("shard")
    ).where(F.col("tick") * k + F.element_at(order, F.col("shard")) < F.lit(int(steps)))
    ticks_df = ticks_df.withColumn(
        "batch", F.col("tick") % F.element_at(nb_map, F.col("shard")).cast("long")
    )
    per_worker = ticks_df.join(moments, ["shard", "batch"]).select("tick", *schedule.step_map_columns(lr))
    # θ ← θ + Σ_s (M_s θ − θ): the identity plus every worker's displacement
    tick_maps = per_worker.groupBy("tick").agg(
        (F.lit(1.0) + F.sum(F.col("a11") - F.lit(1.0))).alias("a11"),
        F.sum("a12").alias("a12"),
        F.sum("a13").alias("a13"),
        F.sum("a21").alias("a21"),
        (F.lit(1.0) + F.sum(F.col("a22") - F.lit(1.0))).alias("a22"),
        F.sum("a23").alias("a23"),
    )
    _, (w, b) = schedule.run_maps(tick_maps, "tick", weight0, bias0, block)
    return int(steps), w, b


_GROUP_SCHEMA = T.StructType(
    [T.StructField("shard", T.IntegerType()), T.StructField("round", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in MAP_COLS]
)


def _compose_group(order: str):
    def compose(pdf):
        import pandas as pd

        pdf = pdf.sort_values(order)
        acc = np.eye(3)
        for m in schedule._matrices(pdf):
            acc = m @ acc
        return pd.DataFrame(
            [{
                "shard": int(pdf["shard"].iloc[0]), "round": int(pdf["round"].iloc[0]),
                "a11": acc[0, 0], "a12": acc[0, 1], "a13": acc[0, 2],
                "a21": acc[1, 0], "a22": acc[1, 1], "a23": acc[1, 2],
            }]
        )

    return compose
