"""Linear model y = w·x + b: moments, scoring, loss, gradient and fits.

Everything about full-batch gradient descent and least squares on a table is
fixed by five means (x, y, x², xy, y²).  One aggregate reads the rows; the
30,000-step recurrence then runs on five numbers per group, on executors,
one task per group of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def moments(df: DataFrame, by: Sequence[str] = (), x: str = "x", y: str = "y") -> DataFrame:
    """n and the means of x, y, x², xy and y², per group of ``by``."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("mean_x"),
        F.avg(yc).alias("mean_y"),
        F.avg(xc * xc).alias("mean_xx"),
        F.avg(xc * yc).alias("mean_xy"),
        F.avg(yc * yc).alias("mean_yy"),
    )


def predict(df: DataFrame, weight: float, bias: float, x: str = "x", out: str = "prediction") -> DataFrame:
    """Add ``weight * x + bias``; the model is two literals Catalyst can fold."""
    return df.withColumn(out, F.lit(float(weight)) * F.col(x).cast("double") + F.lit(float(bias)))


def residual(weight, bias, x: str = "x", y: str = "y"):
    """``e = w·x + b − y`` for literal or column parameters."""
    w = weight if not isinstance(weight, (int, float)) else F.lit(float(weight))
    b = bias if not isinstance(bias, (int, float)) else F.lit(float(bias))
    return w * F.col(x).cast("double") + b - F.col(y).cast("double")


def mean_squared_error(df: DataFrame, weight, bias, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n and the plain mean of squared residuals (no ½)."""
    e = residual(weight, bias)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"))


def gradient(df: DataFrame, weight: float, bias: float, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, loss = mean(e²), grad_w = 2·mean(e·x), grad_b = 2·mean(e)."""
    e = residual(weight, bias)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("loss"),
        (F.lit(2.0) * F.avg(e * F.col("x").cast("double"))).alias("grad_w"),
        (F.lit(2.0) * F.avg(e)).alias("grad_b"),
    )


def least_squares(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n and the exact least-squares slope and intercept.

    Null when fewer than two rows or when every x is equal.
    """
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    degenerate = (F.col("n") < 2) | (F.col("_vx") == 0)
    slope = F.when(degenerate, F.lit(None).cast("double")).otherwise(F.col("_cxy") / F.col("_vx"))
    return agg.select(
        *by,
        "n",
        slope.alias("slope"),
        F.when(degenerate, F.lit(None).cast("double"))
        .otherwise(F.col("_my") - slope * F.col("_mx"))
        .alias("intercept"),
    )


def stable_rate(moment_table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Largest stable learning rate of full-batch descent, from the moments.

    The loss Hessian is ``2·[[mean_xx, mean_x], [mean_x, 1]]``; descent is
    stable below ``2 / lambda_max``.
    """
    mxx, mx = F.col("mean_xx"), F.col("mean_x")
    lam = (mxx + F.lit(1.0)) + F.sqrt((mxx - F.lit(1.0)) * (mxx - F.lit(1.0)) + F.lit(4.0) * mx * mx)
    return moment_table.select(
        *by,
        "n",
        lam.alias("lambda_max"),
        (F.lit(2.0) / lam).alias("max_rate"),
    ).withColumn("stable", F.lit(0.1) < F.col("max_rate"))


_FIT_SCHEMA = T.StructType(
    [
        T.StructField("weight", T.DoubleType()),
        T.StructField("bias", T.DoubleType()),
    ]
)


def full_batch_descent(
    moment_table: DataFrame,
    by: Sequence[str],
    lr: float = 0.1,
    steps: int = 30000,
    weight0: float = 0.0,
    bias0: float = 0.0,
) -> DataFrame:
    """Full-batch gradient descent for every group of a moments table.

    ``w ← w − 2·lr·(w·mean_xx + b·mean_x − mean_xy)`` and
    ``b ← b − 2·lr·(w·mean_x + b − mean_y)``, both from the old values.  Each
    task advances all of its groups together with vector arithmetic.
    """
    keys = list(by)
    schema = T.StructType(
        [moment_table.schema[k] for k in keys]
        + [T.StructField("n", T.LongType())]
        + list(_FIT_SCHEMA.fields)
    )
    rate2 = 2.0 * float(lr)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            mx = pdf["mean_x"].to_numpy(float)
            my = pdf["mean_y"].to_numpy(float)
            mxx = pdf["mean_xx"].to_numpy(float)
            mxy = pdf["mean_xy"].to_numpy(float)
            w = np.full(len(pdf), float(weight0))
            b = np.full(len(pdf), float(bias0))
            for _ in range(int(steps)):
                gw = w * mxx + b * mx - mxy
                gb = w * mx + b - my
                w, b = w - rate2 * gw, b - rate2 * gb
            out = pdf[keys + ["n"]].copy()
            out["n"] = out["n"].astype("int64")
            out["weight"] = w
            out["bias"] = b
            yield out

    cols = keys + ["n", "mean_x", "mean_y", "mean_xx", "mean_xy"]
    return moment_table.select(*cols).mapInPandas(run, schema)


def scalar_descent(m: dict, lr: float, steps: int, weight: float = 0.0, bias: float = 0.0):
    """The same recurrence for one group held as five plain numbers."""
    rate2 = 2.0 * float(lr)
    mx, my, mxx, mxy = m["mean_x"], m["mean_y"], m["mean_xx"], m["mean_xy"]
    w, b = float(weight), float(bias)
    for _ in range(int(steps)):
        w, b = w - rate2 * (w * mxx + b * mx - mxy), b - rate2 * (w * mx + b - my)
    return w, b


def batch_loss(m: pd.DataFrame | dict, w, b):
    """Mean squared residual of a batch from its moments (clamped at zero)."""
    val = (
        w * w * m["mean_xx"]
        + b * b
        + m["mean_yy"]
        + 2.0 * w * b * m["mean_x"]
        - 2.0 * w * m["mean_xy"]
        - 2.0 * b * m["mean_y"]
    )
    return np.maximum(val, 0.0)


MAX_MODELS_PER_PASS = 4096
_CELLS_PER_SLICE = 2_000_000


def evaluate_models(rows: DataFrame, models: DataFrame, keys: Sequence[str] = ("run_id", "step")) -> DataFrame:
    """n and mean squared error of every model in ``models`` over ``rows``.

    The models (``keys``, weight, bias) are collected in chunks of at most
    ``MAX_MODELS_PER_PASS`` and shipped to the tasks; each task scores its rows
    under every model of the chunk with vector arithmetic and emits one
    partial sum per model, which a final aggregate adds up.  Non-finite
    parameters give non-finite losses exactly as row-wise double arithmetic.
    """
    keys = list(keys)
    spark = rows.sparkSession
    total = models.count()
    if total == 0:
        return spark.createDataFrame([], T.StructType(
            [models.schema[k] for k in keys]
            + [T.StructField("n", T.LongType()), T.StructField("mse", T.DoubleType())]))
    if total > MAX_MODELS_PER_PASS:
        from shardfit.operators.ranking import with_position

        chunked = with_position(models.select(*keys, "weight", "bias"), keys, pos="_pos")
        chunked = chunked.withColumn("_chunk", F.expr(f"_pos div {MAX_MODELS_PER_PASS}")).persist()
        parts = []
        for c in range((total + MAX_MODELS_PER_PASS - 1) // MAX_MODELS_PER_PASS):
            part = chunked.where(F.col("_chunk") == c).drop("_pos", "_chunk")
            parts.append(_evaluate_chunk(rows, part, keys))
        result = parts[0]
        for p in parts[1:]:
            result = result.unionByName(p)
        return result
    return _evaluate_chunk(rows, models.select(*keys, "weight", "bias"), keys)


def _evaluate_chunk(rows: DataFrame, models: DataFrame, keys: list) -> DataFrame:
    spark = rows.sparkSession
    got = models.collect()
    weights = np.array([float(r["weight"]) for r in got])
    biases = np.array([float(r["bias"]) for r in got])
    shipped = spark.sparkContext.broadcast((weights, biases))
    schema = T.StructType(
        [T.StructField("_model", T.IntegerType()), T.StructField("_n", T.LongType()),
         T.StructField("_sse", T.DoubleType())]
    )

    def score(batches):
        import pyarrow as pa

        w, b = shipped.value
        slice_rows = max(1, _CELLS_PER_SLICE // max(1, len(w)))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("x").to_numpy(zero_copy_only=False)
            y = batch.column("y").to_numpy(zero_copy_only=False)
            sse = np.zeros(len(w))
            with np.errstate(all="ignore"):
                for lo in range(0, len(x), slice_rows):
                    xs, ys = x[lo:lo + slice_rows], y[lo:lo + slice_rows]
                    e = w[None, :] * xs[:, None] + b[None, :] - ys[:, None]
                    sse += (e * e).sum(axis=0)
            # Arrow keeps NaN as NaN (a pandas round trip would turn it into null)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(w), dtype="int32")),
                 pa.array(np.full(len(w), len(x), dtype="int64")), pa.array(sse)],
                names=["_model", "_n", "_sse"],
            )

    partial = rows.select(F.col("x").cast("double"), F.col("y").cast("double")).mapInArrow(score, schema)
    sums = partial.groupBy("_model").agg(F.sum("_n").alias("n"), F.sum("_sse").alias("_sse"))
    key_rows = [tuple(r[k] for k in keys) + (i,) for i, r in enumerate(got)]
    key_schema = T.StructType([models.schema[k] for k in keys] + [T.StructField("_model", T.IntegerType())])
    # the key table is one row per model of the chunk, bounded by MAX_MODELS_PER_PASS
    key_df = spark.createDataFrame(key_rows, key_schema)
    return F.broadcast(key_df).join(sums, "_model").select(
        *keys, "n", (F.col("_sse") / F.col("n")).alias("mse")
    )


def monthly_backtest(rows: DataFrame) -> DataFrame:
    """Per series and month: the least-squares line through all earlier months, and its error there and in the month.

    ``rows`` has ``series_id, month, x, y``.  Rows are summed up once per series and
    month; earlier months are then put together from these sums.  The sums are
    taken around each month's means, which keeps lines through close points exact.
    """
    own = rows.groupBy("series_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.var_pop("x").alias("vx"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("y").alias("vy"), F.min("x").alias("low"), F.max("x").alias("high"))
    earlier = Window.partitionBy("series_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    past = own.withColumn("past", F.collect_list(F.struct("n", "mx", "my", "vx", "cxy", "vy")).over(earlier))
    past = past.withColumn("narrow", ~F.coalesce(F.min("low").over(earlier) < F.max("high").over(earlier), F.lit(False)))

    def total(value) -> Column:
        return F.aggregate("past", F.lit(0.0), lambda s, p: s + p["n"] * value(p))

    def mean(value) -> Column:
        return F.when(~F.col("narrow"), total(value) / F.col("n_before"))

    means = past.withColumn("n_before", F.aggregate("past", F.lit(0).cast("bigint"), lambda s, p: s + p["n"])).select(
        "*", mean(lambda p: p["mx"]).alias("x0"), mean(lambda p: p["my"]).alias("y0"))
    x0, y0, slope, intercept = (F.col(c) for c in ("x0", "y0", "slope", "intercept"))
    spread = means.select(
        "*", mean(lambda p: p["vx"] + (p["mx"] - x0) * (p["mx"] - x0)).alias("vx0"),
        mean(lambda p: p["cxy"] + (p["mx"] - x0) * (p["my"] - y0)).alias("cxy0"),
        mean(lambda p: p["vy"] + (p["my"] - y0) * (p["my"] - y0)).alias("vy0"))
    lines = spread.withColumn("slope", F.col("cxy0") / F.col("vx0")).withColumn("intercept", y0 - slope * x0)
    gap = slope * F.col("mx") + intercept - F.col("my")
    error = lambda vx, cxy, vy: F.col(vy) - 2 * slope * F.col(cxy) + slope * slope * F.col(vx)
    at_least_zero = lambda c: F.when(c < 0, F.lit(0.0)).otherwise(c)
    return lines.select(
        "series_id", "month", "n", "n_before", "slope", "intercept",
        at_least_zero(error("vx0", "cxy0", "vy0")).alias("mse_before"), (at_least_zero(error("vx", "cxy", "vy")) + gap * gap).alias("mse"))
