"""Minibatch training schedules for the linear model as composed affine maps.

One gradient step on a batch with moments (mean_x, mean_y, mean_xx, mean_xy)
maps (w, b) affinely::

    [w']   [1 − c·mxx   −c·mx    c·mxy] [w]
    [b'] = [ −c·mx     1 − c     c·my ] [b],   c = 2·lr
    [1 ]   [   0          0        1  ] [1]

Such maps compose associatively.  A schedule is a table with one map per step
(or per tick, or per round); executors compose consecutive blocks of it, the
driver chains one 3×3 matrix per block, and an optional second pass replays
each block from its start state to emit the per-step trace.  Thirty thousand
steps cost two small Spark jobs instead of thirty thousand.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAP_COLS = ("a11", "a12", "a13", "a21", "a22", "a23")


def step_map_columns(lr: float | Column):
    """Columns of the affine step map, from batch moment columns."""
    c = F.lit(2.0) * lr
    one = F.lit(1.0)
    mx, my, mxx, mxy = (F.col(k) for k in ("mean_x", "mean_y", "mean_xx", "mean_xy"))
    return [
        (one - c * mxx).alias("a11"),
        (-c * mx).alias("a12"),
        (c * mxy).alias("a13"),
        (-c * mx).alias("a21"),
        (one - c).alias("a22"),
        (c * my).alias("a23"),
    ]


def _matrices(pdf: pd.DataFrame) -> np.ndarray:
    m = np.zeros((len(pdf), 3, 3))
    m[:, 0, 0] = pdf["a11"].to_numpy(float)
    m[:, 0, 1] = pdf["a12"].to_numpy(float)
    m[:, 0, 2] = pdf["a13"].to_numpy(float)
    m[:, 1, 0] = pdf["a21"].to_numpy(float)
    m[:, 1, 1] = pdf["a22"].to_numpy(float)
    m[:, 1, 2] = pdf["a23"].to_numpy(float)
    m[:, 2, 2] = 1.0
    return m


_BLOCK_SCHEMA = T.StructType(
    [T.StructField("_block", T.LongType()), T.StructField("count", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in MAP_COLS]
)


def compose_blocks(maps: DataFrame, order: str, block: int, by: Sequence[str] = ()) -> DataFrame:
    """Compose the maps of each block of ``block`` consecutive ``order`` values, apart for each value of ``by``."""
    by = list(by)

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        acc = np.eye(3)
        with np.errstate(over="ignore", invalid="ignore"):  # schedules may diverge
            for m in _matrices(pdf):
                acc = m @ acc
        row = {c: pdf[c].iloc[0] for c in by} | {"_block": int(pdf["_block"].iloc[0]), "count": len(pdf)}
        row.update(
            a11=acc[0, 0], a12=acc[0, 1], a13=acc[0, 2], a21=acc[1, 0], a22=acc[1, 1], a23=acc[1, 2]
        )
        return pd.DataFrame([row])

    keyed = maps.select(*by, order, *MAP_COLS).withColumn("_block", F.expr(f"{order} div {int(block)}"))
    schema = T.StructType([maps.schema[c] for c in by] + _BLOCK_SCHEMA.fields)
    return keyed.groupBy(*by, "_block").applyInPandas(compose, schema)


def final_states(maps: DataFrame, by: str, order: str, block: int = 4096) -> DataFrame:
    """``weight`` and ``bias`` that each value of ``by`` reaches from 0, 0 through all of its maps.

    Blocks of steps are composed first and then the blocks, so a long schedule
    never sits in one task.
    """
    blocks = compose_blocks(maps, order, block, [by]).withColumnRenamed("_block", "_at")
    whole = compose_blocks(blocks, "_at", 1 << 62, [by])
    return whole.select(by, F.col("a13").alias("weight"), F.col("a23").alias("bias"))


def chain(blocks: list, weight0: float, bias0: float):
    """Start states of every block and the final state, in block order."""
    theta = np.array([float(weight0), float(bias0), 1.0])
    starts = {}
    for r in sorted(blocks, key=lambda r: r["_block"]):
        starts[int(r["_block"])] = (float(theta[0]), float(theta[1]))
        m = np.array([[r["a11"], r["a12"], r["a13"]], [r["a21"], r["a22"], r["a23"]], [0.0, 0.0, 1.0]])
        theta = m @ theta
    return starts, (float(theta[0]), float(theta[1]))


def run_maps(maps: DataFrame, order: str, weight0: float, bias0: float, block: int = 4096):
    """Apply every map in ``order`` to (weight0, bias0).

    Returns ``(block_starts, (weight, bias))``.  Only one matrix per block
    reaches the driver.
    """
    rows = [r.asDict() for r in compose_blocks(maps, order, block).collect()]
    return chain(rows, weight0, bias0)


def replay(
    maps: DataFrame,
    order: str,
    starts: dict,
    block: int,
    extra: Sequence[str] = (),
    loss: bool = True,
) -> DataFrame:
    """Per-map states: ``order``, ``extra`` columns, the loss before, w and b after.

    ``maps`` must carry the batch moments when ``loss`` is requested.  Each
    block replays from its start state, so blocks run in parallel.
    """
    extra = list(extra)
    moment_cols = ["mean_x", "mean_y", "mean_xx", "mean_xy", "mean_yy"] if loss else []
    fields = [maps.schema[order]] + [maps.schema[c] for c in extra]
    if loss:
        fields.append(T.StructField("loss", T.DoubleType()))
    fields += [T.StructField("weight", T.DoubleType()), T.StructField("bias", T.DoubleType())]
    schema = T.StructType(fields)
    start_map = {int(k): v for k, v in starts.items()}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order).reset_index(drop=True)
        w, b = start_map[int(pdf["_block"].iloc[0])]
        mats = _matrices(pdf)
        ws = np.empty(len(pdf) + 1)
        bs = np.empty(len(pdf) + 1)
        ws[0], bs[0] = w, b
        for i, m in enumerate(mats[:, :2].tolist(), 1):
            (a11, a12, a13), (a21, a22, a23) = m
            w, b = a11 * w + a12 * b + a13, a21 * w + a22 * b + a23
            ws[i] = w
            bs[i] = b
        out = pdf[[order] + extra].copy()
        if loss:
            mx, my, mxx, mxy, myy = (pdf[c].to_numpy(float) for c in moment_cols)
            w, b = ws[:-1], bs[:-1]
            gaps = w * w * mxx + b * b + myy + 2.0 * w * b * mx - 2.0 * w * mxy - 2.0 * b * my
            out["loss"] = np.maximum(gaps, 0.0)
        out["weight"] = ws[1:]
        out["bias"] = bs[1:]
        return out

    keyed = maps.select(order, *extra, *MAP_COLS, *moment_cols).withColumn(
        "_block", F.expr(f"{order} div {int(block)}")
    )
    return keyed.groupBy("_block").applyInPandas(run, schema)


def cyclic_steps(
    spark: SparkSession,
    batch_counts: dict,
    first_step: int,
    last_step: int,
    partitions: int | None = None,
) -> DataFrame:
    """The synchronous sharded schedule, one row per global step ``t``.

    ``S`` lists the shards that have a full batch, ascending; step ``t`` uses
    shard ``S[t mod |S|]`` and that shard's batch ``(t div |S|) mod nb``.
    ``local_step`` counts that shard's updates including this one.
    """
    shard_ids = sorted(int(s) for s, nb in batch_counts.items() if nb > 0)
    if not shard_ids:
        raise ValueError("no shard has a full batch")
    counts = [int(batch_counts[s]) for s in shard_ids]
    k = len(shard_ids)
    num = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = F.col("id")
    idx = (t % F.lit(k)).cast("int")
    shard = F.element_at(F.array(*[F.lit(s) for s in shard_ids]), idx + 1)
    nb = F.element_at(F.array(*[F.lit(c) for c in counts]), idx + 1).cast("long")
    turn = F.expr(f"id div {k}")
    return spark.range(int(first_step), int(last_step), 1, num).select(
        t.alias("t"),
        shard.alias("shard"),
        (turn % nb).alias("batch"),
        (turn + F.lit(1)).alias("local_step"),
    )
