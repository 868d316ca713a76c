"""Online linear regression: one gradient step per complete batch.

The model is that of the first ``max_steps`` complete batches in the prescribed
order, whatever the order in which the stream brought them.  Every micro-batch
adds one summary row for each batch that it touched.  The wanted order follows
from these summaries; updates that agree with the last version stay as they
are, and the fit goes on from the first one that differs.  Each update is one
row of the saved model: step, batch, parameters and the batch's means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions import is_finite
from shardfit.operators.linear import batch_loss
from shardfit.session import path_exists
from shardfit.sources.versioned import VersionedTable
from shardfit.streaming.runner import drain

MEANS = ["mean_x", "mean_y", "mean_xx", "mean_xy", "mean_yy"]
UPDATE_SCHEMA = "step bigint, batch_id bigint, loss double, weight double, bias double, " + ", ".join(
    f"{c} double" for c in MEANS)


class OnlineState:
    """The saved updates of one online fit under ``root``, and its batch summaries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model = VersionedTable(spark, f"{self.root}/model")
        self.batches = f"{self.root}/batches"

    def updates(self, limit: int = 1 << 62) -> list[dict]:
        """Updates saved by version ``limit`` or the newest before it, in order."""
        df = self.model.read_at_most(limit)
        return [] if df is None else [r.asDict() for r in df.orderBy("step").collect()]

    def last(self) -> tuple[int, float, float, int | None]:
        """Steps taken, weight, bias and the last batch applied."""
        done = self.updates()
        return (done[-1]["step"], done[-1]["weight"], done[-1]["bias"], done[-1]["batch_id"]) if done else (0, 0.0, 0.0, None)

    def trace(self) -> DataFrame:
        df = self.model.read()
        df = self.spark.createDataFrame([], UPDATE_SCHEMA) if df is None else df
        return df.select("step", "batch_id", "loss", "weight", "bias")

    def summarize(self, touched: DataFrame, epoch: int) -> DataFrame:
        """Add the summaries of a micro-batch; returns those of this and earlier ones."""
        touched.write.mode("overwrite").parquet(f"{self.batches}/epoch={epoch:012d}")
        return self.spark.read.parquet(self.batches).where(F.col("epoch") <= epoch)

    def save(self, version: int, batches: list[dict], lr: float) -> None:
        """Fit the given batches in their order and save every update as a row."""
        done = self.updates(version - 1)
        same = 0
        while same < min(len(done), len(batches)) and all(done[same][c] == batches[same][c] for c in ("batch_id", *MEANS)):
            same += 1
        rows = done[:same]
        start = (rows[-1]["step"], rows[-1]["weight"], rows[-1]["bias"]) if rows else (0, 0.0, 0.0)
        rows += _apply(batches[same:], *start, lr)
        names = ["step", "batch_id", "loss", "weight", "bias", *MEANS]
        self.model.write_version(version, self.spark.createDataFrame([tuple(r[c] for c in names) for r in rows], UPDATE_SCHEMA))


def _apply(batches: list[dict], step: int, w: float, b: float, lr: float) -> list[dict]:
    """Sequential updates over ordered batch means."""
    out = []
    rate2 = 2.0 * lr
    for r in batches:
        loss = float(batch_loss(r, w, b))
        w, b = (w - rate2 * (w * r["mean_xx"] + b * r["mean_x"] - r["mean_xy"]),
                b - rate2 * (w * r["mean_x"] + b - r["mean_y"]))
        step += 1
        out.append(r | {"step": step, "loss": loss, "weight": w, "bias": b})
    return out


def _moments(df: DataFrame, key: str = "batch_id") -> list:
    return df.groupBy(key).agg(
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.avg(F.col("x") * F.col("x")).alias("mean_xx"),
        F.avg(F.col("x") * F.col("y")).alias("mean_xy"), F.avg(F.col("y") * F.col("y")).alias("mean_yy"),
    )


# ---------------------------------------------------------------- events: batches of 100 ids


def _event_batches(stream: DataFrame, batch_size: int) -> DataFrame:
    """Per event batch (``event_id div batch_size``): row count and the five means, in the state store."""
    x = F.col("value").cast("double") / F.lit(100.0)
    y = x * F.lit(0.68) + F.lit(1.2) + (F.col("user_id") % 11 - 5).cast("double") / F.lit(100.0)
    rows = stream.where(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull()
    ).select(F.expr(f"event_id div {batch_size}").alias("batch_id"), x.alias("x"), y.alias("y"))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        F.avg(F.col("x") * F.col("x")).alias("mean_xx"), F.avg(F.col("x") * F.col("y")).alias("mean_xy"),
        F.avg(F.col("y") * F.col("y")).alias("mean_yy"),
    )


def events_handler(state: OnlineState, lr: float, max_steps: int, batch_size: int = 100):
    """Apply the first ``max_steps`` batches of exactly ``batch_size`` rows by ascending id.

    Receives only the batches the micro-batch touched (update mode), each with
    its means over all rows seen so far.  A batch that gets a row too many is
    taken out again.
    """

    def handle(touched: DataFrame, epoch: int) -> None:
        if state.model.has(epoch + 1):
            return
        seen = state.summarize(touched, epoch)
        newest = seen.groupBy("batch_id").agg(F.max_by(F.struct("n", *MEANS), "epoch").alias("s")).select("batch_id", "s.*")
        ready = newest.where(F.col("n") == batch_size).orderBy("batch_id").limit(max_steps)
        state.save(epoch + 1, [r.asDict() for r in ready.select("batch_id", *MEANS).collect()], lr)

    return handle


def fit_events_online(stream: DataFrame, state_dir: str, lr: float = 0.1, max_steps: int = 100,
                      batch_size: int = 100):
    """Drain an events stream into the online model; returns ``(step, weight, bias)``."""
    state = OnlineState(stream.sparkSession, state_dir)
    drain(_event_batches(stream, batch_size), events_handler(state, lr, max_steps, batch_size),
          f"{state_dir}/_stream", output_mode="update")
    return state.last()[:3]


# ---------------------------------------------------------------- feed: batches keyed by batch_id


def _row_bits(row_no: str = "row_no"):
    """Two 64-bit masks marking which row numbers 0–99 a row covers."""
    lo = F.expr(f"CASE WHEN {row_no} BETWEEN 0 AND 63 THEN shiftleft(1L, {row_no}) ELSE 0L END")
    hi = F.expr(f"CASE WHEN {row_no} BETWEEN 64 AND 99 THEN shiftleft(1L, {row_no} - 64) ELSE 0L END")
    return lo, hi


def _feed_rows_log(stream: DataFrame, rows_log: str, checkpoint: str, rows_per_batch: int) -> None:
    """Usable feed rows, one per (batch_id, row_no), appended per micro-batch.

    The stream's own state store remembers which keys were seen, so a
    redelivery is dropped without reading earlier output.
    """
    usable = is_finite("x") & is_finite("y") & F.col("row_no").between(0, rows_per_batch - 1)
    rows = stream.where(usable).select(
        "batch_id", "row_no", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")
    ).dropDuplicates(["batch_id", "row_no"])

    def keep(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{rows_log}/epoch={epoch:012d}")

    drain(rows, keep, checkpoint)


def _feed_summaries(stream: DataFrame, rows_per_batch: int) -> DataFrame:
    """Per batch: coverage masks of usable row numbers and the first arrival (state store)."""
    usable = is_finite("x") & is_finite("y") & F.col("row_no").between(0, rows_per_batch - 1)
    lo, hi = _row_bits("row_no")
    return stream.select(
        "batch_id", "arrived_at",
        F.when(usable, lo).otherwise(F.lit(0).cast("long")).alias("lo"),
        F.when(usable, hi).otherwise(F.lit(0).cast("long")).alias("hi"),
    ).groupBy("batch_id").agg(
        F.bit_or("lo").alias("lo"), F.bit_or("hi").alias("hi"), F.min("arrived_at").alias("first_arrival"))


def _complete(rows_per_batch: int):
    return (F.bit_count("lo") == 64) & (F.bit_count("hi") == rows_per_batch - 64)


def _summed(seen: DataFrame) -> DataFrame:
    """Coverage and first arrival of each batch over all micro-batches."""
    return seen.groupBy("batch_id").agg(
        F.bit_or("lo").alias("lo"), F.bit_or("hi").alias("hi"), F.min("first_arrival").alias("first_arrival"))


def feed_handler(state: OnlineState, rows_log: str, lr: float, max_steps: int, rows_per_batch: int = 100):
    """Apply the first ``max_steps`` batches with all their rows, by first arrival.

    Receives only the batches touched by the micro-batch (update mode), and
    reads from the row log only the rows of batches that were not applied before.
    """
    spark = state.spark

    def handle(touched: DataFrame, epoch: int) -> None:
        if state.model.has(epoch + 1):
            return
        ready = _summed(state.summarize(touched, epoch)).where(_complete(rows_per_batch))
        order = [int(r[0]) for r in ready.orderBy("first_arrival", "batch_id").limit(max_steps).select("batch_id").collect()]
        found = {r["batch_id"]: r for r in state.updates(epoch)}
        if new := [i for i in order if i not in found]:
            rows = spark.read.parquet(rows_log).where(F.col("batch_id").isin(new))
            found |= {int(r["batch_id"]): r.asDict() for r in _moments(rows).collect()}
        state.save(epoch + 1, [found[i] for i in order], lr)

    return handle


def fit_feed_online(stream: DataFrame, state_dir: str, lr: float = 0.1, max_steps: int = 100,
                    rows_per_batch: int = 100):
    """Drain the arrival feed into the online model.

    Two streaming queries over the same source: the first appends usable rows
    to a row log, the second follows per-batch coverage and applies batches
    as they complete.  Returns ``(step, weight, bias, last_batch_id,
    batches_skipped)`` where skipped counts batch ids seen that never became
    usable.
    """
    spark = stream.sparkSession
    state = OnlineState(spark, state_dir)
    rows_log = f"{state_dir}/rows"
    _feed_rows_log(stream, rows_log, f"{state_dir}/_rows_stream", rows_per_batch)
    drain(_feed_summaries(stream, rows_per_batch), feed_handler(state, rows_log, lr, max_steps, rows_per_batch),
          f"{state_dir}/_stream", output_mode="update")
    skipped = 0
    if path_exists(spark, state.batches):
        skipped = _summed(spark.read.parquet(state.batches)).where(~_complete(rows_per_batch)).count()
    return *state.last(), skipped
