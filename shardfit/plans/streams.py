"""Streaming jobs over the event table, the arrival feed and the worker trace.

Each reads its table as a file stream and keeps its state and stream
checkpoint in a fresh folder under ``spark.checkpoint.dir``; pointing a job
at an existing state folder resumes it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.operators.checkpoints import latest_linear_saves
from shardfit.plans.io import rows_df, run_folder
from shardfit.sources.tables import read_table, stream_table
from shardfit.streaming import feed, online_linear

FEED_SCORING_RUN = 9000002

EVENTS_ONLINE_FIT_SQL = """
WITH RECURSIVE
xy AS (SELECT event_id // 100 AS batch, value / 100 AS x,
              0.68::DOUBLE * (value / 100) + 1.2::DOUBLE + (user_id % 11 - 5) / 100 AS y
       FROM events WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL),
mb AS (SELECT batch, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx, avg(x * y) AS mxy FROM xy
       GROUP BY batch HAVING count(*) = 100),
m AS (SELECT row_number() OVER (ORDER BY batch) - 1 AS k, * FROM mb),
gd(step, w, b) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my)
  FROM gd JOIN m ON m.k = step WHERE step < 100)
SELECT CAST(max(step) AS BIGINT) AS step, round(arg_max(w, step), 6) AS weight,
       round(arg_max(b, step), 6) AS bias FROM gd
"""


def events_online_fit(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Online regression over events read as a stream, 100 updates at most."""
    state_dir = state_dir or run_folder(spark, "events_online_fit")
    step, w, b = online_linear.fit_events_online(stream_table(spark, folder, "events"), state_dir)
    df = rows_df(spark, [(step, w, b)], "step bigint, weight double, bias double")
    return df.select("step", F.round("weight", 6).alias("weight"), F.round("bias", 6).alias("bias"))


_FEED_ORDER = """fb AS (
  SELECT batch_id, min(arrived_at) AS first_arrival,
         count(DISTINCT CASE WHEN isfinite(x) AND isfinite(y) AND row_no BETWEEN 0 AND 99 THEN row_no END) AS cov
  FROM xy_feed GROUP BY batch_id),
ok AS (SELECT batch_id, row_number() OVER (ORDER BY first_arrival, batch_id) AS k FROM fb WHERE cov = 100),
r AS (SELECT batch_id, row_no, CAST(any_value(x) AS DOUBLE) AS x, CAST(any_value(y) AS DOUBLE) AS y FROM xy_feed
      WHERE isfinite(x) AND isfinite(y) AND batch_id IN (SELECT batch_id FROM ok) GROUP BY batch_id, row_no),
m AS (SELECT ok.k, r.batch_id, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx, avg(x * y) AS mxy,
             avg(y * y) AS myy FROM r JOIN ok USING (batch_id) GROUP BY ok.k, r.batch_id),
gd(step, w, b, batch_id, loss) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE, NULL::BIGINT, NULL::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.2::DOUBLE * (w * mxx + b * mx - mxy), b - 0.2::DOUBLE * (w * mx + b - my),
         m.batch_id, greatest(w * w * mxx + b * b + myy + 2 * w * b * mx - 2 * w * mxy - 2 * b * my, 0)
  FROM gd JOIN m ON m.k = step + 1 WHERE step < 100)"""

LINEAR_ONLINE_FIT_SQL = f"""
WITH RECURSIVE {_FEED_ORDER}
SELECT CAST(max(step) AS BIGINT) AS step, arg_max(w, step) AS weight, arg_max(b, step) AS bias,
       arg_max(batch_id, step) AS last_batch_id,
       (SELECT count(*) FROM fb WHERE cov < 100) AS batches_skipped
FROM gd
"""

LINEAR_ONLINE_TRACE_SQL = f"""
WITH RECURSIVE {_FEED_ORDER}
SELECT CAST(step AS BIGINT) AS step, batch_id, loss, w AS weight, b AS bias FROM gd WHERE step > 0
"""


def _feed_fit(spark: SparkSession, folder: str, state_dir: str | None):
    state_dir = state_dir or run_folder(spark, "linear_online_fit")
    result = online_linear.fit_feed_online(stream_table(spark, folder, "xy_feed"), state_dir)
    return state_dir, result


def linear_online_fit(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Online regression over the arrival feed: one step per newly complete batch."""
    _, (step, w, b, last, skipped) = _feed_fit(spark, folder, state_dir)
    return rows_df(spark, [(step, w, b, last, skipped)],
                   "step bigint, weight double, bias double, last_batch_id bigint, batches_skipped bigint")


def linear_online_trace(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """History of the online regression: loss before and parameters after each update."""
    root, _ = _feed_fit(spark, folder, state_dir)
    return online_linear.OnlineState(spark, root).trace()


FEED_UPSERT_SQL = """
SELECT batch_id, row_no, arg_min(producer, o) AS producer, CAST(arg_min(x, o) AS DOUBLE) AS x,
       CAST(arg_min(y, o) AS DOUBLE) AS y, arg_min(produced_at, o) AS produced_at,
       arg_min(arrived_at, o) AS arrived_at
FROM (SELECT *, (arrived_at, producer, x IS NULL, x, y IS NULL, y) AS o FROM xy_feed)
GROUP BY batch_id, row_no
"""


def feed_upsert(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Merge the feed, read as a stream, into a clean table keyed by batch and row."""
    state_dir = state_dir or run_folder(spark, "feed_upsert")
    return feed.upsert_feed(stream_table(spark, folder, "xy_feed"), state_dir)


STREAM_FEED_SCORING_SQL = f"""
WITH m AS (SELECT weight, bias FROM linear_params WHERE run_id = {FEED_SCORING_RUN} ORDER BY step DESC LIMIT 1),
f AS (SELECT batch_id, row_no, CAST(arg_min(x, (arrived_at, producer, x IS NULL, x, y IS NULL, y)) AS DOUBLE) AS x,
             CAST(arg_min(y, (arrived_at, producer, x IS NULL, x, y IS NULL, y)) AS DOUBLE) AS y
      FROM xy_feed GROUP BY batch_id, row_no)
SELECT batch_id, count(*) AS n, avg((m.weight * x + m.bias - y) * (m.weight * x + m.bias - y)) AS mse
FROM f, m WHERE isfinite(x) AND isfinite(y) GROUP BY batch_id
"""


def stream_feed_scoring(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Score each arriving feed batch with run 9000002's latest saved model."""
    saves = latest_linear_saves(read_table(spark, folder, "linear_params"))
    model = saves.where(F.col("run_id") == FEED_SCORING_RUN).collect()
    if not model:
        raise ValueError(f"run {FEED_SCORING_RUN} has no saved linear model")
    state_dir = state_dir or run_folder(spark, "stream_feed_scoring")
    return feed.score_feed(stream_table(spark, folder, "xy_feed"), state_dir,
                           float(model[0]["weight"]), float(model[0]["bias"]))


STEP_LOG_STREAM_PROGRESS_SQL = """
WITH l AS (SELECT DISTINCT run_id, worker, local_step, global_step, loss, weight, bias FROM step_log),
f AS (SELECT run_id, loss, row_number() OVER (PARTITION BY run_id ORDER BY global_step DESC, local_step DESC,
                                                worker) AS rn FROM l)
SELECT a.run_id, a.lines, a.last_step, t.last_logged_at, f.loss AS latest_loss
FROM (SELECT run_id, count(*) AS lines, max(global_step) AS last_step FROM l GROUP BY run_id) a
JOIN (SELECT run_id, max(logged_at) AS last_logged_at FROM step_log GROUP BY run_id) t USING (run_id)
JOIN f ON f.run_id = a.run_id AND f.rn = 1
"""


def step_log_stream_progress(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Per-run training progress from worker trace lines read as a stream."""
    state_dir = state_dir or run_folder(spark, "step_log_progress")
    return feed.trace_progress(stream_table(spark, folder, "step_log"), state_dir)


FEED_BATCH_REPORT_SQL = """
WITH r AS (SELECT batch_id, row_no, count(*) AS d, bool_or(coalesce(isfinite(x) AND isfinite(y), false)) AS u,
                  min(arrived_at) AS a FROM xy_feed GROUP BY batch_id, row_no),
b AS (SELECT batch_id, max(d) AS deliveries, count(*) AS rows, count(*) FILTER (WHERE u) AS usable_rows,
             min(a) AS first_arrival FROM r GROUP BY batch_id)
SELECT batch_id, deliveries, rows, usable_rows, first_arrival, usable_rows = 100 AS complete,
       coalesce(min(first_arrival) OVER (ORDER BY batch_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                < first_arrival, false) AS late
FROM b
"""


def feed_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arriving batch: deliveries, completeness and lateness of the feed."""
    from shardfit.operators.feed import batch_report

    return batch_report(read_table(spark, folder, "xy_feed"))
