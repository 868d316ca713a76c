"""Regression jobs over ``xy_points``: cleaning, layout, scoring and fits.

The main series (4100000001) is the one the sharded trainers use.  Usable
rows have non-null, finite x and y and x inside [0, 1]; rows sharing a
point_id are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions import is_finite
from shardfit.operators import batching, linear, regression_data, runs, schedule, training_linear
from shardfit.operators.checkpoints import latest_linear_saves
from shardfit.plans.io import rows_df, run_folder, write_and_read
from shardfit.sources.synthetic import run_examples
from shardfit.sources.tables import read_table

MAIN_SERIES = 4100000001
SCORING_RUN = 9000001
RESUMED_RUN = 9000005

_USABLE = """usable AS (
  SELECT point_id, any_value(series_id) AS series_id,
         CAST(any_value(x) AS DOUBLE) AS x, CAST(any_value(y) AS DOUBLE) AS y
  FROM xy_points
  WHERE isfinite(x) AND isfinite(y) AND x >= 0 AND x <= 1
  GROUP BY point_id)"""

_MAIN_LAYOUT = f"""{_USABLE},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS pos, count(*) OVER () AS n
  FROM usable WHERE series_id = {MAIN_SERIES}),
sharded AS (SELECT *, (pos * 2) // n AS shard FROM ranked),
inshard AS (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY point_id) - 1 AS rk,
         count(*) OVER (PARTITION BY shard) AS srows
  FROM sharded),
batched AS (SELECT *, rk // 100 AS batch FROM inshard WHERE rk // 100 < srows // 100),
m AS (
  SELECT shard, batch, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx, avg(x * y) AS mxy,
         avg(y * y) AS myy
  FROM batched GROUP BY shard, batch),
sl AS (
  SELECT row_number() OVER (ORDER BY shard) - 1 AS k, shard, count(*) AS nb
  FROM m GROUP BY shard),
ns AS (SELECT count(*) AS c FROM sl)"""


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "xy_points")


def _main_layout(spark: SparkSession, folder: str, shards: int = 2, batch_size: int = 100) -> DataFrame:
    usable = regression_data.usable_points(_points(spark, folder), MAIN_SERIES)
    return batching.sequential_batches(usable, ["point_id"], shards, batch_size)


def _main_moments(spark: SparkSession, folder: str) -> DataFrame:
    return batching.batch_moments(_main_layout(spark, folder)).persist()


# ---------------------------------------------------------------- preparation

AFFINE_LABEL_SQL = """
SELECT point_id, CAST(x AS DOUBLE) AS x, CAST(x AS DOUBLE) * 0.68::DOUBLE + 1.2::DOUBLE AS label
FROM xy_points
"""


def affine_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every regression example with the noiseless target 0.68·x + 1.2."""
    pts = _points(spark, folder).select("point_id", F.col("x").cast("double").alias("x"))
    return regression_data.affine_label(pts, "x", 0.68, 1.2)


XY_QUALITY_REPORT_SQL = """
WITH raw AS (SELECT series_id, count(*) AS rows FROM xy_points GROUP BY series_id),
d AS (SELECT point_id, any_value(series_id) AS series_id, any_value(x) AS x, any_value(y) AS y
      FROM xy_points GROUP BY point_id),
r AS (SELECT series_id,
        CASE WHEN x IS NULL OR y IS NULL THEN 'null'
             WHEN NOT isfinite(x) OR NOT isfinite(y) THEN 'nonfinite'
             WHEN x < 0 OR x > 1 THEN 'unscaled' ELSE 'usable' END AS reason
      FROM d)
SELECT raw.series_id, raw.rows, count(*) AS distinct_points, raw.rows - count(*) AS repeated,
       count(*) FILTER (WHERE reason = 'null') AS null_rows,
       count(*) FILTER (WHERE reason = 'nonfinite') AS nonfinite_rows,
       count(*) FILTER (WHERE reason = 'unscaled') AS unscaled_rows,
       count(*) FILTER (WHERE reason = 'usable') AS usable_rows
FROM raw JOIN r USING (series_id)
GROUP BY raw.series_id, raw.rows
"""


def xy_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: usable rows and rejected rows by reason; writes the quarantine."""
    pts = _points(spark, folder)
    out = run_folder(spark, "xy_quality")
    regression_data.rejected_points(pts).write.parquet(f"{out}/rejected")
    return write_and_read(regression_data.quality_report(pts), f"{out}/report")


ASSIGN_SHARDS_SQL = f"""
WITH {_USABLE},
r AS (SELECT point_id, row_number() OVER (ORDER BY point_id) - 1 AS pos, count(*) OVER () AS n
      FROM usable)
SELECT point_id, pos, CAST((pos * 2) // n AS INTEGER) AS shard FROM r
"""


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Usable examples of all series cut into two contiguous near-equal shards."""
    usable = regression_data.usable_points(_points(spark, folder))
    return batching.assign_shards(usable.select("point_id"), ["point_id"], 2).select(
        "point_id", "pos", "shard"
    )


_ALL_LAYOUT = f"""{_USABLE},
r AS (SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS pos, count(*) OVER () AS n
      FROM usable),
s AS (SELECT *, (pos * 2) // n AS shard FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY point_id) - 1 AS rk,
             count(*) OVER (PARTITION BY shard) AS srows FROM s),
kept AS (SELECT * FROM b WHERE rk // 100 < srows // 100)"""

SEQUENTIAL_BATCHES_SQL = f"""
WITH {_ALL_LAYOUT}
SELECT point_id, CAST(shard AS INTEGER) AS shard, CAST(rk // 100 AS BIGINT) AS batch, x, y FROM kept
"""


def sequential_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive full 100-row batches inside each of two shards of usable rows."""
    usable = regression_data.usable_points(_points(spark, folder))
    return batching.sequential_batches(usable, ["point_id"], 2, 100).select(
        "point_id", "shard", "batch", "x", "y"
    )


PACK_BATCHES_SQL = f"""
WITH {_ALL_LAYOUT}
SELECT CAST(shard AS INTEGER) AS shard, CAST(rk // 100 AS BIGINT) AS batch,
       list(point_id ORDER BY point_id) AS ids, list(x ORDER BY point_id) AS x,
       list(y ORDER BY point_id) AS y
FROM kept GROUP BY shard, rk // 100
"""


def pack_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each full batch as aligned id, x and y arrays in point_id order."""
    usable = regression_data.usable_points(_points(spark, folder))
    laid = batching.sequential_batches(usable, ["point_id"], 2, 100)
    packed = batching.pack_batches(laid, ["shard", "batch"], "point_id", ["x", "y"])
    return packed.withColumnRenamed("point_id", "ids")


# ---------------------------------------------------------------- scoring and loss


def _latest_model(spark: SparkSession, folder: str, run_id: int):
    saves = latest_linear_saves(read_table(spark, folder, "linear_params"))
    row = saves.where(F.col("run_id") == F.lit(run_id)).collect()
    if not row:
        raise ValueError(f"run {run_id} has no saved linear model")
    return float(row[0]["weight"]), float(row[0]["bias"])


_LATEST_9000001 = f"""m AS (SELECT weight, bias FROM linear_params WHERE run_id = {SCORING_RUN}
      ORDER BY step DESC LIMIT 1)"""

LINEAR_PREDICT_SQL = f"""
WITH {_LATEST_9000001},
p AS (SELECT point_id, CAST(any_value(x) AS DOUBLE) AS x FROM xy_points WHERE x IS NOT NULL
      GROUP BY point_id)
SELECT point_id, x, m.weight * x + m.bias AS prediction FROM p, m
"""


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct example with the latest saved model of run 9000001."""
    w, b = _latest_model(spark, folder, SCORING_RUN)
    pts = (
        _points(spark, folder)
        .where(F.col("x").isNotNull())
        .select("point_id", F.col("x").cast("double").alias("x"))
        .dropDuplicates(["point_id"])
    )
    return linear.predict(pts, w, b, "x", "prediction")


MEAN_SQUARED_ERROR_SQL = f"""
WITH {_USABLE}, {_LATEST_9000001}
SELECT series_id, count(*) AS n, avg((m.weight * x + m.bias - y) * (m.weight * x + m.bias - y)) AS mse
FROM usable, m GROUP BY series_id
"""


def mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the plain mean squared error of run 9000001's latest model."""
    w, b = _latest_model(spark, folder, SCORING_RUN)
    usable = regression_data.usable_points(_points(spark, folder))
    return linear.mean_squared_error(usable, w, b, ["series_id"])


LINEAR_GRADIENT_SQL = f"""
WITH {_USABLE},
e AS (SELECT series_id, x, 0.5::DOUBLE * x + 1.0::DOUBLE - y AS e FROM usable)
SELECT series_id, count(*) AS n, avg(e * e) AS loss, 2 * avg(e * x) AS grad_w, 2 * avg(e) AS grad_b
FROM e GROUP BY series_id
"""


def linear_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, loss and gradient of the mean squared error at w = 0.5, b = 1."""
    usable = regression_data.usable_points(_points(spark, folder))
    return linear.gradient(usable, 0.5, 1.0, ["series_id"])


SERIES_MOMENTS_SQL = f"""
WITH {_USABLE}
SELECT series_id, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, avg(x * x) AS mean_xx,
       avg(x * y) AS mean_xy, avg(y * y) AS mean_yy
FROM usable GROUP BY series_id
"""


def series_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the five means that fix full-batch descent and least squares."""
    usable = regression_data.usable_points(_points(spark, folder))
    return linear.moments(usable, ["series_id"])


STABLE_RATE_PER_SERIES_SQL = """
WITH d AS (SELECT point_id, any_value(series_id) AS series_id, CAST(any_value(x) AS DOUBLE) AS x
           FROM xy_points WHERE isfinite(x) AND isfinite(y) GROUP BY point_id),
m AS (SELECT series_id, count(*) AS n, avg(x) AS mx, avg(x * x) AS mxx FROM d GROUP BY series_id),
l AS (SELECT series_id, n, (mxx + 1) + sqrt((mxx - 1) * (mxx - 1) + 4 * mx * mx) AS lambda_max FROM m)
SELECT series_id, n, lambda_max, 2 / lambda_max AS max_rate, 0.1 < 2 / lambda_max AS stable FROM l
"""


def stable_rate_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the largest stable rate of descent on raw (unscaled) x."""
    pts = _points(spark, folder)
    rows = (
        pts.where(is_finite("x") & is_finite("y"))
        .select("point_id", "series_id", F.col("x").cast("double").alias("x"),
                F.col("y").cast("double").alias("y"))
        .dropDuplicates(["point_id"])
    )
    return linear.stable_rate(linear.moments(rows, ["series_id"]), ["series_id"])


LINEAR_LEAST_SQUARES_SQL = f"""
WITH {_USABLE},
a AS (SELECT series_id, count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, avg(x) AS mx,
             avg(y) AS my FROM usable GROUP BY series_id)
SELECT series_id, n,
       CASE WHEN n < 2 OR vx = 0 THEN NULL ELSE cxy / vx END AS slope,
       CASE WHEN n < 2 OR vx = 0 THEN NULL ELSE my - (cxy / vx) * mx END AS intercept
FROM a
"""


def linear_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the exact least-squares line descent should approach."""
    usable = regression_data.usable_points(_points(spark, folder))
    return linear.least_squares(usable, ["series_id"])


# ---------------------------------------------------------------- full-batch fits

FIT_LINEAR_SQL = f"""
WITH RECURSIVE {_USABLE},
u AS (SELECT * FROM usable WHERE series_id = {MAIN_SERIES}),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx, avg(x * y) AS mxy FROM u),
gd(step, w, b) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd, m WHERE step < 30000)
SELECT CAST(30000 AS BIGINT) AS step, w AS weight, b AS bias,
       (SELECT avg((w * x + b - y) * (w * x + b - y)) FROM u) AS loss, n
FROM gd, m WHERE step = 30000
"""


def fit_linear(spark: SparkSession, folder: str, steps: int = 30000, lr: float = 0.1) -> DataFrame:
    """Full-batch descent on the main series; writes the model and the quarantine."""
    pts = _points(spark, folder)
    main = pts.where(F.col("series_id") == F.lit(MAIN_SERIES))
    usable = regression_data.usable_points(main).persist()
    m = linear.moments(usable).collect()[0].asDict()
    if not m["n"]:
        usable.unpersist()
        raise ValueError("no usable rows in the main series")
    w, b = linear.scalar_descent(m, lr, steps)
    loss = linear.mean_squared_error(usable, w, b).collect()[0]["mse"]
    usable.unpersist()
    out = run_folder(spark, "fit_linear")
    regression_data.rejected_points(main).write.parquet(f"{out}/rejected")
    model = rows_df(spark, [(int(steps), w, b, float(loss), int(m["n"]))],
                    "step bigint, weight double, bias double, loss double, n bigint")
    return write_and_read(model, f"{out}/model")


FIT_LINEAR_PER_SERIES_SQL = f"""
WITH RECURSIVE {_USABLE},
m AS (SELECT series_id, count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx,
             avg(x * y) AS mxy FROM usable GROUP BY series_id),
gd(series_id, step, w, b) AS (
  SELECT series_id, 0, 0::DOUBLE, 0::DOUBLE FROM m
  UNION ALL
  SELECT gd.series_id, step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy),
         b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd JOIN m USING (series_id) WHERE step < 30000),
f AS (SELECT series_id, w, b FROM gd WHERE step = 30000)
SELECT f.series_id, m.n, f.w AS weight, f.b AS bias,
       (SELECT avg((f.w * u.x + f.b - u.y) * (f.w * u.x + f.b - u.y)) FROM usable u
        WHERE u.series_id = f.series_id) AS loss
FROM f JOIN m USING (series_id)
"""


def fit_linear_per_series(spark: SparkSession, folder: str, steps: int = 30000,
                          lr: float = 0.1) -> DataFrame:
    """One full-batch descent per series, all series in one job; writes the models."""
    usable = regression_data.usable_points(_points(spark, folder)).persist()
    fits = linear.full_batch_descent(linear.moments(usable, ["series_id"]), ["series_id"], lr, steps)
    out = run_folder(spark, "fit_linear_per_series")
    fits = write_and_read(fits, f"{out}/fits")
    # one row per series; AQE broadcasts it when its measured size is small
    e = linear.residual(F.col("weight"), F.col("bias"))
    losses = usable.join(fits.select("series_id", "weight", "bias"), "series_id").groupBy(
        "series_id"
    ).agg(F.avg(e * e).alias("loss"))
    model = fits.join(losses, "series_id").select("series_id", "n", "weight", "bias", "loss")
    result = write_and_read(model, f"{out}/model")
    usable.unpersist()
    return result


# ---------------------------------------------------------------- sharded layout

MINIBATCH_MOMENTS_SQL = f"""
WITH {_USABLE},
ranked AS (SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS pos, count(*) OVER () AS n
           FROM usable WHERE series_id = {MAIN_SERIES}),
sharded AS (SELECT *, (pos * 2) // n AS shard FROM ranked),
inshard AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY point_id) - 1 AS rk,
                   count(*) OVER (PARTITION BY shard) AS srows FROM sharded)
SELECT CAST(shard AS INTEGER) AS shard, CAST(rk // 100 AS BIGINT) AS batch, count(*) AS n,
       min(point_id) AS first_point_id, avg(x) AS mean_x, avg(y) AS mean_y, avg(x * x) AS mean_xx,
       avg(x * y) AS mean_xy
FROM inshard WHERE rk // 100 < srows // 100 GROUP BY shard, rk // 100
"""


def minibatch_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard and batch of the main-series layout, the moments of its update."""
    return batching.batch_moments(_main_layout(spark, folder)).select(
        "shard", "batch", "n", "first_point_id", "mean_x", "mean_y", "mean_xx", "mean_xy"
    )


SHARD_REPORT_SQL = f"""
WITH {_USABLE},
ranked AS (SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS pos, count(*) OVER () AS n
           FROM usable WHERE series_id = {MAIN_SERIES}),
c AS (SELECT (pos * 2) // n AS shard, count(*) AS rows FROM ranked GROUP BY 1),
s AS (SELECT CAST(t.shard AS INTEGER) AS shard, coalesce(c.rows, 0) AS rows
      FROM range(2) t(shard) LEFT JOIN c ON c.shard = t.shard),
f AS (SELECT *, rows // 100 AS full_batches FROM s),
k AS (SELECT shard, row_number() OVER (ORDER BY shard) - 1 AS idx FROM f WHERE full_batches > 0),
kc AS (SELECT count(*) AS ns FROM k)
SELECT f.shard, f.rows, f.full_batches, f.rows - 100 * f.full_batches AS dropped_rows,
       CASE WHEN k.idx IS NULL THEN 0 ELSE (30000 - k.idx + kc.ns - 1) // kc.ns END AS steps
FROM f LEFT JOIN k USING (shard), kc
"""


def shard_report(spark: SparkSession, folder: str, shards: int = 2, batch_size: int = 100,
                 steps: int = 30000) -> DataFrame:
    """One status row per shard of the main-series job: rows, batches, drops, steps."""
    return _shard_status(spark, regression_data.usable_points(_points(spark, folder), MAIN_SERIES).count(), shards, batch_size, steps)


def _shard_status(spark, total: int, shards: int, batch_size: int, steps: int) -> DataFrame:
    # row ``pos`` of ``total`` belongs to shard pos·shards div total, so the number of rows tells all sizes
    ends = [-(-s * total // shards) for s in range(shards + 1)]
    counts = {s: ends[s + 1] - ends[s] for s in range(shards)}
    full = {s: counts.get(s, 0) // batch_size for s in range(shards)}
    active = [s for s in range(shards) if full[s] > 0]
    rows = []
    for s in range(shards):
        n = counts.get(s, 0)
        used = 0
        if s in active:
            i = active.index(s)
            used = (steps - i + len(active) - 1) // len(active)
        rows.append((s, n, full[s], n - full[s] * batch_size, used))
    return rows_df(spark, rows, "shard int, rows bigint, full_batches bigint, dropped_rows bigint, steps bigint")


# ---------------------------------------------------------------- sharded trainers

_SYNC_RECURSION = """gd(step, w, b, loss) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE, NULL::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my),
         greatest(w * w * mxx + b * b + myy + 2 * w * b * mx - 2 * w * mxy - 2 * b * my, 0)
  FROM gd
  JOIN sl ON sl.k = step % (SELECT c FROM ns)
  JOIN m ON m.shard = sl.shard AND m.batch = (step // (SELECT c FROM ns)) % sl.nb
  WHERE step < 30000)"""

LINEAR_CLUSTER_FIT_SQL = f"""
WITH RECURSIVE {_MAIN_LAYOUT},
{_SYNC_RECURSION},
used AS (SELECT count(*) AS rows_used FROM batched),
dropped AS (SELECT count(*) AS rows_dropped FROM (
  SELECT point_id FROM xy_points WHERE series_id = {MAIN_SERIES} GROUP BY point_id
  HAVING NOT bool_or(coalesce(isfinite(x) AND isfinite(y) AND x >= 0 AND x <= 1, false))))
SELECT CAST(step AS BIGINT) AS step, w AS weight, b AS bias, loss, rows_used, rows_dropped
FROM gd, used, dropped WHERE step = 30000
"""


def linear_cluster_fit(spark: SparkSession, folder: str, steps: int = 30000, lr: float = 0.1,
                       shards: int = 2, batch_size: int = 100) -> DataFrame:
    """Synchronous minibatch descent over two shards of the main series.

    Writes the model table, the per-step trace, one status row per shard and
    the quarantined rows; returns the final model with rows used and dropped.
    """
    pts = _points(spark, folder)
    main = pts.where(F.col("series_id") == F.lit(MAIN_SERIES))
    usable = regression_data.usable_points(main)
    laid = batching.sequential_batches(usable, ["point_id"], shards, batch_size, drop_last=False).persist()
    moments = batching.batch_moments(
        laid.where(F.col("batch") < F.expr(f"shard_rows div {batch_size}"))
    ).persist()
    out = run_folder(spark, "linear_cluster_fit")
    w, b, loss = training_linear.fit_sync(
        spark, moments, lr, steps, trace_path=f"{out}/trace"
    )
    rows_used = int(moments.agg(F.sum("n")).collect()[0][0] or 0)
    rejected = regression_data.rejected_points(main)
    rejected.write.parquet(f"{out}/rejected")
    rows_dropped = spark.read.parquet(f"{out}/rejected").count()
    _shard_status(spark, laid.count(), shards, batch_size, steps).write.parquet(f"{out}/shards")
    laid.unpersist()
    moments.unpersist()
    rows_df(spark, [(int(steps), w, b)], "step bigint, weight double, bias double").write.parquet(
        f"{out}/model"
    )
    result = rows_df(
        spark, [(int(steps), w, b, loss, rows_used, int(rows_dropped))],
        "step bigint, weight double, bias double, loss double, rows_used bigint, rows_dropped bigint",
    )
    return write_and_read(result, f"{out}/result")


LINEAR_CLUSTER_TRACE_SQL = f"""
WITH RECURSIVE {_MAIN_LAYOUT},
gd(step, w, b, loss, shard, local_step) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE, NULL::DOUBLE, NULL::INTEGER, NULL::BIGINT
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my),
         greatest(w * w * mxx + b * b + myy + 2 * w * b * mx - 2 * w * mxy - 2 * b * my, 0),
         CAST(sl.shard AS INTEGER), CAST(step // (SELECT c FROM ns) + 1 AS BIGINT)
  FROM gd
  JOIN sl ON sl.k = step % (SELECT c FROM ns)
  JOIN m ON m.shard = sl.shard AND m.batch = (step // (SELECT c FROM ns)) % sl.nb
  WHERE step < 30000)
SELECT shard, local_step, CAST(step AS BIGINT) AS step, loss, w AS weight, b AS bias
FROM gd WHERE step > 0
"""


def linear_cluster_trace(spark: SparkSession, folder: str, steps: int = 30000,
                         lr: float = 0.1) -> DataFrame:
    """Per-update history of the sharded minibatch job, written as a table."""
    moments = _main_moments(spark, folder)
    out = run_folder(spark, "linear_cluster_trace")
    training_linear.fit_sync(spark, moments, lr, steps, trace_path=f"{out}/trace")
    moments.unpersist()
    return spark.read.parquet(f"{out}/trace")


def fit_linear_data_parallel(spark: SparkSession, folder: str, rounds: int = 300,
                             local_steps: int = 50, lr: float = 0.1) -> DataFrame:
    """Local steps on each shard, then a row-weighted average, for 300 rounds.

    The model table grows while the run goes on, by a hundred finished rounds at a time.
    """
    moments = _main_moments(spark, folder)
    path, w, b = f"{run_folder(spark, 'fit_linear_data_parallel')}/model", 0.0, 0.0
    for first in range(0, rounds, 100):
        rows = training_linear.fit_data_parallel(spark, moments, lr, local_steps, min(rounds, first + 100),
                                                 weight0=w, bias0=b, first_round=first)
        rows_df(spark, rows, "round int, step bigint, weight double, bias double").write.mode("append").parquet(path)
        w, b = rows[-1][2:]
    moments.unpersist()
    return spark.read.parquet(path)


def fit_linear_async(spark: SparkSession, folder: str, steps: int = 30000, lr: float = 0.1) -> DataFrame:
    """Two workers racing on one shared model of the main series."""
    moments = _main_moments(spark, folder)
    updates, w, b = training_linear.fit_async(spark, moments, lr, steps)
    moments.unpersist()
    return rows_df(spark, [(updates, w, b)], "step bigint, weight double, bias double")


_TWO_SHARD_ROUNDS = """gd(r, i, w0, b0, w1, b1) AS (
  SELECT 0, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT CASE WHEN i + 1 = {L} THEN r + 1 ELSE r END, CASE WHEN i + 1 = {L} THEN 0 ELSE i + 1 END,
         CASE WHEN i + 1 = {L} THEN c0 * nw0 + (1 - c0) * nw1 ELSE nw0 END,
         CASE WHEN i + 1 = {L} THEN c0 * nb0 + (1 - c0) * nb1 ELSE nb0 END,
         CASE WHEN i + 1 = {L} THEN c0 * nw0 + (1 - c0) * nw1 ELSE nw1 END,
         CASE WHEN i + 1 = {L} THEN c0 * nb0 + (1 - c0) * nb1 ELSE nb1 END
  FROM (
    SELECT gd.*, s0.nb * 100.0 / (s0.nb * 100.0 + s1.nb * 100.0) AS c0,
           w0 - 0.2::DOUBLE * (w0 * m0.mxx + b0 * m0.mx - m0.mxy) AS nw0,
           b0 - 0.2::DOUBLE * (w0 * m0.mx + b0 - m0.my) AS nb0,
           w1 - 0.2::DOUBLE * (w1 * m1.mxx + b1 * m1.mx - m1.mxy) AS nw1,
           b1 - 0.2::DOUBLE * (w1 * m1.mx + b1 - m1.my) AS nb1
    FROM gd
    JOIN sl s0 ON s0.k = 0 JOIN m m0 ON m0.shard = s0.shard AND m0.batch = (gd.r * {L} + gd.i) % s0.nb
    JOIN sl s1 ON s1.k = 1 JOIN m m1 ON m1.shard = s1.shard AND m1.batch = (gd.r * {L} + gd.i) % s1.nb
    WHERE gd.r < {R}) t)"""

FIT_LINEAR_DATA_PARALLEL_SQL = f"""
WITH RECURSIVE {_MAIN_LAYOUT},
{_TWO_SHARD_ROUNDS.format(L=50, R=300)}
SELECT CAST(r - 1 AS INTEGER) AS round, CAST(r * 50 * 2 AS BIGINT) AS step, w0 AS weight, b0 AS bias
FROM gd WHERE i = 0 AND r > 0
"""

FIT_LINEAR_ASYNC_SQL = f"""
WITH RECURSIVE {_MAIN_LAYOUT},
gd(j, w, b) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT j + 1,
         w - 0.2::DOUBLE * (w * m0.mxx + b * m0.mx - m0.mxy) - 0.2::DOUBLE * (w * m1.mxx + b * m1.mx - m1.mxy),
         b - 0.2::DOUBLE * (w * m0.mx + b - m0.my) - 0.2::DOUBLE * (w * m1.mx + b - m1.my)
  FROM gd
  JOIN sl s0 ON s0.k = 0 JOIN m m0 ON m0.shard = s0.shard AND m0.batch = gd.j % s0.nb
  JOIN sl s1 ON s1.k = 1 JOIN m m1 ON m1.shard = s1.shard AND m1.batch = gd.j % s1.nb
  WHERE j < 15000)
SELECT CAST(2 * j AS BIGINT) AS step, w AS weight, b AS bias FROM gd WHERE j = 15000
"""


RESUME_LINEAR_FIT_SQL = f"""
WITH RECURSIVE {_MAIN_LAYOUT},
start AS (SELECT step AS k, weight, bias FROM linear_params WHERE run_id = {RESUMED_RUN}
          ORDER BY step DESC LIMIT 1),
gd(step, w, b) AS (
  SELECT k, weight, bias FROM start
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd
  JOIN sl ON sl.k = step % (SELECT c FROM ns)
  JOIN m ON m.shard = sl.shard AND m.batch = (step // (SELECT c FROM ns)) % sl.nb
  WHERE step < 30000)
SELECT CAST({RESUMED_RUN} AS BIGINT) AS run_id, CAST(step AS BIGINT) AS step, w AS weight, b AS bias
FROM gd WHERE step = 30000
"""


def resume_linear_fit(spark: SparkSession, folder: str, run_id: int = RESUMED_RUN) -> DataFrame:
    """Continue a stopped sharded run from its latest save to its step limit."""
    runs = read_table(spark, folder, "train_runs").where(F.col("run_id") == F.lit(run_id)).collect()
    if not runs:
        raise ValueError(f"run {run_id} is not in train_runs")
    limit, lr = int(runs[0]["train_steps"]), float(runs[0]["learning_rate"])
    saves = latest_linear_saves(read_table(spark, folder, "linear_params"))
    start = saves.where(F.col("run_id") == F.lit(run_id)).collect()
    if not start:
        raise ValueError(f"run {run_id} has no save to resume from")
    k, w0, b0 = int(start[0]["step"]), float(start[0]["weight"]), float(start[0]["bias"])
    moments = _main_moments(spark, folder)
    w, b, _ = training_linear.fit_sync(spark, moments, lr, limit, w0, b0, first_step=k)
    moments.unpersist()
    out = run_folder(spark, "resume_linear_fit")
    save = rows_df(spark, [(int(run_id), limit, w, b)],
                   "run_id bigint, step bigint, weight double, bias double")
    save.withColumn("saved_at", F.current_timestamp()).write.parquet(f"{out}/linear_params")
    return save


CHECKPOINT_LOSS_CURVE_SQL = f"""
WITH {_USABLE},
u AS (SELECT x, y FROM usable WHERE series_id = {MAIN_SERIES}),
p AS (SELECT DISTINCT run_id, step, weight, bias FROM linear_params)
SELECT run_id, step, count(*) AS n, avg((weight * x + bias - y) * (weight * x + bias - y)) AS mse
FROM p, u GROUP BY run_id, step
"""


def checkpoint_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved linear model evaluated on the usable rows of the main series."""
    usable = regression_data.usable_points(_points(spark, folder), MAIN_SERIES)
    saves = read_table(spark, folder, "linear_params").dropDuplicates(["run_id", "step"])
    return linear.evaluate_models(usable, saves)


FIT_CONVERGENCE_REPORT_SQL = f"""
WITH RECURSIVE {_USABLE},
m AS (SELECT series_id, count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx,
             avg(x * y) AS mxy, covar_pop(x, y) AS cxy, var_pop(x) AS vx FROM usable GROUP BY series_id),
gd(series_id, step, w, b) AS (
  SELECT series_id, 0, 0::DOUBLE, 0::DOUBLE FROM m
  UNION ALL
  SELECT gd.series_id, step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy),
         b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd JOIN m USING (series_id) WHERE step < 30000),
f AS (SELECT series_id, w, b FROM gd WHERE step = 30000),
ls AS (SELECT series_id, n, CASE WHEN n < 2 OR vx = 0 THEN NULL ELSE cxy / vx END AS slope,
              CASE WHEN n < 2 OR vx = 0 THEN NULL ELSE my - (cxy / vx) * mx END AS intercept FROM m)
SELECT series_id, n, f.w AS weight, f.b AS bias, slope, intercept,
       abs(f.w - slope) AS weight_gap, abs(f.b - intercept) AS bias_gap,
       coalesce(abs(f.w - slope) <= 1e-3 AND abs(f.b - intercept) <= 1e-3, false) AS converged
FROM f JOIN ls USING (series_id)
"""


def fit_convergence_report(spark: SparkSession, folder: str, steps: int = 30000, lr: float = 0.1,
                           tolerance: float = 1e-3) -> DataFrame:
    """Per series: the descent fit after 30,000 steps against the exact least-squares line.

    A series converged when both parameters are within ``tolerance`` of the
    least-squares values; a constant-x series has no least-squares line and
    never counts as converged.
    """
    usable = regression_data.usable_points(_points(spark, folder)).persist()
    fits = linear.full_batch_descent(linear.moments(usable, ["series_id"]), ["series_id"], lr, steps)
    exact = linear.least_squares(usable, ["series_id"]).drop("n")
    wg = F.abs(F.col("weight") - F.col("slope"))
    bg = F.abs(F.col("bias") - F.col("intercept"))
    return fits.join(exact, "series_id").select(
        "series_id", "n", "weight", "bias", "slope", "intercept", wg.alias("weight_gap"), bg.alias("bias_gap"),
        F.coalesce((wg <= tolerance) & (bg <= tolerance), F.lit(False)).alias("converged"),
    )


def uniform_source_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid linear run on noiseless examples that the cluster generates for it.

    Examples are summed up to moments per run and step where they come into being;
    only these are stored.  One row per run.
    """
    settings = runs.run_settings(read_table(spark, folder, "train_runs")).where(
        (F.col("kind") == "linear") & is_finite("learning_rate") & (F.col("learning_rate") > 0)
        & (F.col("train_steps") > 0) & (F.col("batch_size") > 0)
    )
    moments = write_and_read(linear.moments(run_examples(settings), ["run_id", "step"]),
                             f"{run_folder(spark, 'uniform_source_fit')}/moments")
    rates = moments.join(settings.select("run_id", "learning_rate"), "run_id")
    maps = rates.select("run_id", "step", *schedule.step_map_columns(F.col("learning_rate")))
    means = moments.groupBy("run_id").agg((F.sum(F.col("n") * F.col("mean_x")) / F.sum("n")).alias("mean_x"))
    finite = lambda c: F.when(is_finite(c), F.col(c)).alias(c)
    return settings.join(means, "run_id").join(schedule.final_states(maps, "run_id", "step"), "run_id").select(
        "run_id", (F.col("batch_size") * F.col("train_steps").cast("bigint")).alias("rows"),
        F.col("train_steps").cast("bigint").alias("step"), "mean_x", finite("weight"), finite("bias"))


LINEAR_BACKTEST_SQL = """
WITH u AS (
  SELECT any_value(series_id) AS series_id, CAST(date_trunc('month', any_value(recorded_at)) AS DATE) AS month,
         CAST(any_value(x) AS DOUBLE) AS x, CAST(any_value(y) AS DOUBLE) AS y
  FROM xy_points WHERE isfinite(x) AND isfinite(y) AND x >= 0 AND x <= 1 GROUP BY point_id),
m AS (SELECT series_id, month, count(*) AS n FROM u GROUP BY ALL),
b AS (SELECT m.series_id, m.month, count(*) AS n_before,
             CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
             CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
      FROM m JOIN u ON u.series_id = m.series_id AND u.month < m.month GROUP BY ALL),
e AS (SELECT b.series_id, b.month, avg((slope * x + intercept - y) ** 2) FILTER (WHERE u.month < b.month) AS mse_before,
             avg((slope * x + intercept - y) ** 2) FILTER (WHERE u.month = b.month) AS mse
      FROM b JOIN u ON u.series_id = b.series_id AND u.month <= b.month GROUP BY ALL)
SELECT series_id, month, n, coalesce(n_before, 0) AS n_before, slope, intercept, mse_before, mse
FROM m LEFT JOIN b USING (series_id, month) LEFT JOIN e USING (series_id, month)
"""


def linear_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each series' line holds for newer examples: fit on earlier months, test on the next one."""
    return linear.monthly_backtest(regression_data.usable_months(_points(spark, folder)))
