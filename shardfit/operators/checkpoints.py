"""Saved models: latest saves, completeness checks and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions import is_finite


def latest_linear_saves(params: DataFrame) -> DataFrame:
    """Per run, the linear save with the largest step (repeated saves are equal)."""
    best = params.groupBy("run_id").agg(
        F.max_by(F.struct("step", "weight", "bias", "saved_at"), F.col("step")).alias("_s")
    )
    return best.select("run_id", "_s.step", "_s.weight", "_s.bias", "_s.saved_at")


def merge_by_key(current: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Keyed upsert: an update replaces every current row with its key.

    Other rows stay; exactly repeated rows collapse to one.  Merging the same
    updates again gives the same table.
    """
    keys = list(keys)
    upd = updates.select(*current.columns).dropDuplicates()
    kept = current.join(upd.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(upd).dropDuplicates()


def mlp_state_check(params: DataFrame, runs: DataFrame, inputs: int = 784, classes: int = 10) -> DataFrame:
    """Per saved (run, step, tensor): entry counts against the run's shape.

    ``expected`` follows the run's hidden width; ``distinct`` counts distinct
    (i, j) inside the expected index range; status is ok, incomplete, extra or
    bad_value (first that applies).
    """
    h = F.col("hidden_units")
    shaped = params.join(runs.select("run_id", "hidden_units"), "run_id", "left")
    in_range = (
        F.when(F.col("tensor") == "hid_w", F.col("i").between(0, inputs - 1) & (F.col("j") >= 0) & (F.col("j") < h))
        .when(F.col("tensor") == "hid_b", (F.col("i") == 0) & (F.col("j") >= 0) & (F.col("j") < h))
        .when(F.col("tensor") == "sm_w", (F.col("i") >= 0) & (F.col("i") < h) & F.col("j").between(0, classes - 1))
        .when(F.col("tensor") == "sm_b", (F.col("i") == 0) & F.col("j").between(0, classes - 1))
        .otherwise(F.lit(False))
    )
    expected = (
        F.when(F.col("tensor") == "hid_w", F.lit(inputs) * h)
        .when(F.col("tensor") == "hid_b", h)
        .when(F.col("tensor") == "sm_w", h * F.lit(classes))
        .when(F.col("tensor") == "sm_b", F.lit(classes))
    ).cast("bigint")
    finite = is_finite("value") & is_finite("m") & is_finite("v")
    pair = F.when(F.coalesce(in_range, F.lit(False)), F.struct("i", "j"))
    per = shaped.groupBy("run_id", "step", "tensor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(pair).alias("distinct"),
        F.first(expected).alias("expected"),
        F.min(finite.cast("int")).alias("_finite"),
    )
    status = (
        F.when(F.col("expected").isNull() | (F.col("distinct") < F.col("expected")), F.lit("incomplete"))
        .when(F.col("rows") > F.col("distinct"), F.lit("extra"))
        .when(F.col("_finite") == 0, F.lit("bad_value"))
        .when(F.col("rows") == F.col("expected"), F.lit("ok"))
        .otherwise(F.lit("extra"))
    )
    return per.select("run_id", "step", "tensor", "rows", "distinct", "expected", status.alias("status"))


LINEAR_SAVE_SCHEMA = "run_id bigint, step bigint, weight double, bias double, saved_at timestamp"


def save_linear_model(spark, path: str, run_id: int, step: int, weight: float, bias: float) -> None:
    """Append one linear save ``(run_id, step, weight, bias, saved_at)`` to the table at ``path``."""
    row = spark.createDataFrame([(int(run_id), int(step), float(weight), float(bias))],
                                "run_id bigint, step bigint, weight double, bias double")
    row.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(path)


def load_linear_model(spark, path: str, run_id: int):
    """The latest save of ``run_id`` in the table at ``path``: ``(step, weight, bias)`` or None."""
    rows = latest_linear_saves(spark.read.parquet(path)).where(F.col("run_id") == F.lit(run_id)).collect()
    if not rows:
        return None
    return int(rows[0]["step"]), float(rows[0]["weight"]), float(rows[0]["bias"])
