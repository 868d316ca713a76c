"""Regression checks with known answers on labels built from event values.

``x = value / 100`` and ``y = 0.68·x + 1.2 + (user_id mod 11 − 5) / 100``.  The
noise term makes one batch different from another, so a trainer that keeps
re-using its first batch gives a visibly wrong answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.operators import batching, linear, training_linear
from shardfit.plans import regression
from shardfit.operators.ranking import with_position
from shardfit.operators.regression_data import event_examples
from shardfit.plans.io import rows_df
from shardfit.sources.tables import read_table

_EVENTS_XY = """xy AS (
  SELECT event_id, user_id, value, value / 100 AS x,
         0.68::DOUBLE * (value / 100) + 1.2::DOUBLE + (user_id % 11 - 5) / 100 AS y
  FROM events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL)"""

_EVENTS_LAYOUT = f"""{_EVENTS_XY},
r AS (SELECT *, row_number() OVER (ORDER BY event_id, user_id, value) - 1 AS pos,
             count(*) OVER () AS n FROM xy),
s AS (SELECT *, (pos * 2) // n AS shard FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY event_id, user_id, value) - 1 AS rk,
             count(*) OVER (PARTITION BY shard) AS srows FROM s),
batched AS (SELECT *, rk // 100 AS batch FROM b WHERE rk // 100 < srows // 100),
m AS (SELECT shard, batch, count(*) AS cnt, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx,
             avg(x * y) AS mxy FROM batched GROUP BY shard, batch)"""


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return event_examples(read_table(spark, folder, "events"))


def _rounded(spark: SparkSession, rows: list, schema: str, cols: list) -> DataFrame:
    df = rows_df(spark, rows, schema)
    return df.select(*[F.round(c, 6).alias(c) if c in cols else F.col(c) for c in df.columns])


def _two_shard_moments(spark: SparkSession, folder: str) -> DataFrame:
    laid = batching.sequential_batches(_examples(spark, folder), ["event_id", "user_id", "value"], 2, 100)
    return batching.batch_moments(laid, first=None).persist()


EVENTS_GRADIENT_CHECK_SQL = f"""
WITH {_EVENTS_XY},
e AS (SELECT x, 0.5::DOUBLE * x + 1.0::DOUBLE - y AS e FROM xy)
SELECT count(*) AS n, round(avg(e * e), 6) AS mse, round(2 * avg(e * x), 6) AS grad_w,
       round(2 * avg(e), 6) AS grad_b
FROM e
"""


def events_gradient_check(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and gradient at w = 0.5, b = 1 over every event-built example."""
    g = linear.gradient(_examples(spark, folder), 0.5, 1.0)
    return g.select(
        "n", F.round("loss", 6).alias("mse"), F.round("grad_w", 6).alias("grad_w"),
        F.round("grad_b", 6).alias("grad_b"),
    )


EVENTS_MINIBATCH_FIT_SQL = f"""
WITH RECURSIVE {_EVENTS_XY},
mb AS (SELECT event_id // 100 AS batch, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx,
              avg(x * y) AS mxy FROM xy GROUP BY 1 HAVING count(*) = 100),
m AS (SELECT row_number() OVER (ORDER BY batch) - 1 AS k, * FROM mb),
gd(step, w, b) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd JOIN m ON m.k = step % (SELECT count(*) FROM m) WHERE step < 300)
SELECT CAST(step AS BIGINT) AS step, round(w, 6) AS weight, round(b, 6) AS bias FROM gd WHERE step = 300
"""


def events_minibatch_fit(spark: SparkSession, folder: str, steps: int = 300, lr: float = 0.1) -> DataFrame:
    """One shard, batches of 100 consecutive event ids, cycled for 300 steps."""
    ex = _examples(spark, folder).withColumn("_id_batch", F.expr("event_id div 100"))
    full = batching.batch_moments(ex, keys=["_id_batch"], first=None).where(F.col("n") == 100)
    ordered = with_position(full, ["_id_batch"], pos="batch").select(
        F.lit(0).alias("shard"), "batch", "n", "mean_x", "mean_y", "mean_xx", "mean_xy", "mean_yy"
    ).persist()
    w, b, _ = training_linear.fit_sync(spark, ordered, lr, steps)
    ordered.unpersist()
    return _rounded(spark, [(int(steps), w, b)], "step bigint, weight double, bias double",
                    ["weight", "bias"])


EVENTS_TWO_SHARD_FIT_SQL = f"""
WITH RECURSIVE {_EVENTS_LAYOUT},
sl AS (SELECT row_number() OVER (ORDER BY shard) - 1 AS k, shard, count(*) AS nb FROM m GROUP BY shard),
ns AS (SELECT count(*) AS c FROM sl),
gd(step, w, b) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd
  JOIN sl ON sl.k = step % (SELECT c FROM ns)
  JOIN m ON m.shard = sl.shard AND m.batch = (step // (SELECT c FROM ns)) % sl.nb
  WHERE step < 300)
SELECT CAST(step AS BIGINT) AS step, round(w, 6) AS weight, round(b, 6) AS bias FROM gd WHERE step = 300
"""


def events_two_shard_fit(spark: SparkSession, folder: str, steps: int = 300, lr: float = 0.1) -> DataFrame:
    """Synchronous minibatch descent over two contiguous shards of event examples."""
    moments = _two_shard_moments(spark, folder)
    w, b, _ = training_linear.fit_sync(spark, moments, lr, steps)
    moments.unpersist()
    return _rounded(spark, [(int(steps), w, b)], "step bigint, weight double, bias double",
                    ["weight", "bias"])


EVENTS_DATA_PARALLEL_FIT_SQL = f"""
WITH RECURSIVE {_EVENTS_LAYOUT},
sl AS (SELECT row_number() OVER (ORDER BY shard) - 1 AS k, shard, count(*) AS nb FROM m GROUP BY shard),
{regression._TWO_SHARD_ROUNDS.format(L=50, R=3)}
SELECT CAST(r - 1 AS INTEGER) AS round, CAST(r * 50 * 2 AS BIGINT) AS step, round(w0, 6) AS weight,
       round(b0, 6) AS bias
FROM gd WHERE i = 0 AND r > 0
"""


def events_data_parallel_fit(spark: SparkSession, folder: str, rounds: int = 3, local_steps: int = 50,
                             lr: float = 0.1) -> DataFrame:
    """Local steps per shard then a row-weighted average, three rounds."""
    moments = _two_shard_moments(spark, folder)
    rows = training_linear.fit_data_parallel(spark, moments, lr, local_steps, rounds)
    moments.unpersist()
    return _rounded(spark, rows, "round int, step bigint, weight double, bias double",
                    ["weight", "bias"])


LINEITEM_LINEAR_FIT_SQL = """
WITH RECURSIVE
xy AS (SELECT x, 0.68::DOUBLE * x + 1.2::DOUBLE AS y
       FROM (SELECT (l_quantity - 1) / 50 AS x FROM lineitem WHERE l_quantity IS NOT NULL)),
m AS (SELECT avg(x) mx, avg(y) my, avg(x * x) mxx, avg(x * y) mxy FROM xy),
gd(step, w, b) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd, m WHERE step < 100)
SELECT CAST(step AS BIGINT) AS step, round(w, 6) AS weight, round(b, 6) AS bias FROM gd WHERE step = 100
"""


def lineitem_linear_fit(spark: SparkSession, folder: str, steps: int = 100, lr: float = 0.1) -> DataFrame:
    """0.68·x + 1.2 on scaled order quantities, full-batch descent for 100 steps."""
    li = read_table(spark, folder, "lineitem").where(F.col("l_quantity").isNotNull())
    x = (F.col("l_quantity").cast("double") - F.lit(1.0)) / F.lit(50.0)
    xy = li.select(x.alias("x")).withColumn("y", F.col("x") * F.lit(0.68) + F.lit(1.2))
    m = linear.moments(xy).collect()[0].asDict()
    if not m["n"]:
        raise ValueError("lineitem has no quantities")
    w, b = linear.scalar_descent(m, lr, steps)
    return _rounded(spark, [(int(steps), w, b)], "step bigint, weight double, bias double",
                    ["weight", "bias"])
