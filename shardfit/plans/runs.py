"""Jobs over the history of training runs: settings, lineage, traces, outcomes, saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions import normalized_text
from shardfit.operators import checkpoints, runs
from shardfit.plans.io import run_folder, write_and_read
from shardfit.sources.tables import read_table
from shardfit.sources.versioned import VersionedTable

MERGED_RUN, MERGED_STEP = 9000007, 2000


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "step_log")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_runs")


_LINES = """l AS (SELECT DISTINCT run_id, worker, local_step, global_step, loss, weight, bias FROM step_log)"""

RUN_SETTINGS_SQL = """
SELECT run_id, lower(trim(kind)) AS kind, learning_rate, CAST(coalesce(batch_size, 100) AS INTEGER) AS batch_size,
       train_steps, hidden_units, workers, resumed_from,
       coalesce(lower(trim(kind)) IN ('linear', 'mlp') AND learning_rate > 0 AND train_steps > 0
                AND workers >= 1 AND ((hidden_units IS NOT NULL) = (lower(trim(kind)) = 'mlp')), false) AS valid
FROM train_runs
"""


def run_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted settings normalized to what trainers use, with a validity flag."""
    return runs.run_settings(_runs(spark, folder))


RUN_LINEAGE_SQL = """
WITH RECURSIVE r AS (SELECT run_id, resumed_from FROM train_runs),
link AS (SELECT r.run_id, p.run_id AS parent FROM r LEFT JOIN r p ON p.run_id = r.resumed_from),
walk(run_id, anc, depth) AS (
  SELECT run_id, run_id, 0 FROM link
  UNION ALL
  SELECT w.run_id, l.parent, w.depth + 1 FROM walk w JOIN link l ON l.run_id = w.anc
  WHERE l.parent IS NOT NULL),
roots AS (SELECT run_id, arg_max(anc, depth) AS root_run_id, max(depth) AS depth FROM walk GROUP BY run_id),
rng AS (SELECT run_id, min(global_step) AS first_step, max(global_step) AS last_step FROM step_log
        WHERE global_step > 0 GROUP BY run_id),
pr AS (SELECT roots.*, rng.first_step, rng.last_step FROM roots LEFT JOIN rng USING (run_id))
SELECT run_id, root_run_id, CAST(depth AS INTEGER) AS depth, first_step, last_step,
       max(last_step) OVER (PARTITION BY root_run_id) AS chain_last_step
FROM pr
"""


def run_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's resume chain: root, depth, own step range and the chain's last step."""
    return runs.run_lineage(_runs(spark, folder), _log(spark, folder))


RUN_FINAL_STATE_SQL = f"""
WITH {_LINES},
f AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY global_step DESC, local_step DESC, worker)
             AS rn FROM l),
a AS (SELECT run_id, count(*) AS lines, max(global_step) AS last_step,
             bool_or(coalesce(NOT isfinite(loss), false) OR coalesce(NOT isfinite(weight), false)
                     OR coalesce(NOT isfinite(bias), false)) AS bad
      FROM l GROUP BY run_id)
SELECT t.run_id, coalesce(a.lines, 0) AS lines, a.last_step,
       CASE WHEN a.last_step IS NULL THEN NULL ELSE greatest(a.last_step - t.train_steps, 0) END AS overshoot,
       f.loss, f.weight, f.bias,
       CASE WHEN a.lines IS NULL THEN 'never_started' WHEN a.bad THEN 'diverged'
            WHEN a.last_step < t.train_steps THEN 'stopped' ELSE 'done' END AS status
FROM train_runs t LEFT JOIN a USING (run_id) LEFT JOIN f ON f.run_id = t.run_id AND f.rn = 1
"""


def run_final_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: final logged state, overshoot past its limit, and its outcome."""
    return runs.run_final_state(_runs(spark, folder), _log(spark, folder))


WORKER_STEP_REPORT_SQL = """
WITH l AS (SELECT DISTINCT run_id, worker, local_step, global_step, loss, weight, bias FROM step_log
           WHERE global_step > 0),
s AS (SELECT DISTINCT run_id, worker, global_step FROM l),
shared AS (SELECT run_id, global_step FROM s GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT s.run_id, s.worker, count(*) AS raced FROM s JOIN shared USING (run_id, global_step) GROUP BY ALL)
SELECT l.run_id, l.worker, count(*) AS lines, min(global_step) AS first_step, max(global_step) AS last_step,
       max(local_step) AS max_local_step, coalesce(any_value(r.raced), 0) AS raced
FROM l LEFT JOIN r USING (run_id, worker) GROUP BY l.run_id, l.worker
"""


def worker_step_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and worker: updates reported, step range and races with other workers."""
    return runs.worker_step_report(_log(spark, folder))


TRAINING_TRACE_SQL = """
SELECT DISTINCT run_id, worker AS shard, local_step, global_step AS step, loss, weight, bias
FROM step_log WHERE global_step > 0
"""


def training_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trace of updates, each distinct line once, written as a table."""
    out = run_folder(spark, "training_trace")
    return write_and_read(runs.training_trace(_log(spark, folder)), f"{out}/trace")


LOSS_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT run_id, worker, local_step, global_step, loss, weight, bias FROM step_log
           WHERE global_step > 0 AND global_step % 100 = 0 AND loss IS NOT NULL)
SELECT run_id, global_step AS step, 'cost' AS tag, avg(loss) AS loss FROM l GROUP BY run_id, global_step
"""


def loss_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The loss curve tagged 'cost', one point every 100 global steps per run."""
    return runs.loss_summary(_log(spark, folder), 100)


DIVERGED_RUNS_SQL = """
WITH f AS (SELECT *, coalesce(NOT isfinite(loss), false) OR coalesce(NOT isfinite(weight), false)
                     OR coalesce(NOT isfinite(bias), false) AS bad FROM step_log),
b AS (SELECT run_id, min(global_step) AS first_bad_step FROM f WHERE bad GROUP BY run_id),
n AS (SELECT run_id, count(*) AS bad_lines FROM (
        SELECT DISTINCT run_id, worker, local_step, global_step, loss, weight, bias, logged_at FROM f WHERE bad)
      GROUP BY run_id),
g AS (SELECT f.run_id, max(f.global_step) AS last_good_step FROM f JOIN b USING (run_id)
      WHERE NOT f.bad AND f.global_step < b.first_bad_step GROUP BY f.run_id)
SELECT b.run_id, t.learning_rate, b.first_bad_step, g.last_good_step, n.bad_lines
FROM b JOIN n USING (run_id) LEFT JOIN g USING (run_id) LEFT JOIN train_runs t USING (run_id)
"""


def diverged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose loss or parameters went NaN or infinite, and the step it started."""
    return runs.diverged_runs(_log(spark, folder), _runs(spark, folder))


LATEST_LINEAR_CHECKPOINT_SQL = """
SELECT run_id, arg_max(step, step) AS step, arg_max(weight, step) AS weight, arg_max(bias, step) AS bias,
       arg_max(saved_at, step) AS saved_at
FROM linear_params GROUP BY run_id
"""


def latest_linear_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The model to resume from: each run's most recent linear save."""
    return checkpoints.latest_linear_saves(read_table(spark, folder, "linear_params"))


_FINAL_LINEAR = """fin AS (
  SELECT run_id, global_step AS step, weight, bias, logged_at AS saved_at FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.run_id
                                   ORDER BY global_step DESC, local_step DESC, worker, logged_at) AS rn
    FROM step_log s JOIN train_runs t USING (run_id)
    WHERE lower(trim(t.kind)) = 'linear' AND s.weight IS NOT NULL AND s.bias IS NOT NULL
      AND s.global_step <= t.train_steps)
  WHERE rn = 1)"""

LINEAR_CHECKPOINT_MERGE_SQL = f"""
WITH {_FINAL_LINEAR}
SELECT DISTINCT * FROM (
  SELECT run_id, step, weight, bias, saved_at FROM linear_params p
  WHERE NOT EXISTS (SELECT 1 FROM fin WHERE fin.run_id = p.run_id AND fin.step = p.step)
  UNION ALL
  SELECT run_id, step, weight, bias, saved_at FROM fin)
"""


def final_linear_states(step_log: DataFrame, train_runs: DataFrame) -> DataFrame:
    """Each linear run's last logged model within its step limit, as a save row."""
    linear = train_runs.where(normalized_text("kind") == F.lit("linear")).select("run_id", "train_steps")
    lines = step_log.join(linear, "run_id").where(
        F.col("weight").isNotNull() & F.col("bias").isNotNull() & (F.col("global_step") <= F.col("train_steps"))
    )
    order = F.struct(F.col("global_step"), F.col("local_step"), (-F.col("worker")).alias("_w"),
                     (-F.unix_micros("logged_at")).alias("_t"))
    best = lines.groupBy("run_id").agg(
        F.max_by(F.struct("global_step", "weight", "bias", "logged_at"), order).alias("_f")
    )
    return best.select(
        "run_id", F.col("_f.global_step").alias("step"), F.col("_f.weight").alias("weight"),
        F.col("_f.bias").alias("bias"), F.col("_f.logged_at").alias("saved_at"),
    )


def linear_checkpoint_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every linear run's final logged state into the saved-model table.

    The table is a versioned copy of ``linear_params`` under the shared
    folder; the merge writes its next version, and running it again with the
    same input changes nothing.
    """
    table = VersionedTable(spark, f"{run_folder(spark, 'linear_params')}")
    table.write(read_table(spark, folder, "linear_params"))
    updates = final_linear_states(_log(spark, folder), _runs(spark, folder))
    return table.write(checkpoints.merge_by_key(table.read(), updates, ["run_id", "step"]))


MLP_CHECKPOINT_CHECK_SQL = """
WITH p AS (SELECT m.*, t.hidden_units AS h FROM mlp_params m LEFT JOIN train_runs t USING (run_id)),
q AS (SELECT *,
        CASE tensor WHEN 'hid_w' THEN i BETWEEN 0 AND 783 AND j >= 0 AND j < h
                    WHEN 'hid_b' THEN i = 0 AND j >= 0 AND j < h
                    WHEN 'sm_w' THEN i >= 0 AND i < h AND j BETWEEN 0 AND 9
                    WHEN 'sm_b' THEN i = 0 AND j BETWEEN 0 AND 9 ELSE false END AS ok_ij,
        CASE tensor WHEN 'hid_w' THEN 784 * h WHEN 'hid_b' THEN h WHEN 'sm_w' THEN h * 10
                    WHEN 'sm_b' THEN 10 END AS expected,
        isfinite(value) AND isfinite(m) AND isfinite(v) AS fin
      FROM p),
a AS (SELECT run_id, step, tensor, count(*) AS rows,
             count(DISTINCT CASE WHEN coalesce(ok_ij, false) THEN (i, j) END) AS "distinct",
             CAST(any_value(expected) AS BIGINT) AS expected, bool_and(fin) AS fin
      FROM q GROUP BY run_id, step, tensor)
SELECT run_id, step, tensor, rows, "distinct", expected,
       CASE WHEN expected IS NULL OR "distinct" < expected THEN 'incomplete'
            WHEN rows > "distinct" THEN 'extra'
            WHEN NOT fin THEN 'bad_value'
            WHEN rows = expected THEN 'ok' ELSE 'extra' END AS status
FROM a
"""


def mlp_checkpoint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every saved classifier state, per run, step and tensor."""
    return checkpoints.mlp_state_check(read_table(spark, folder, "mlp_params"), _runs(spark, folder))


MLP_CHECKPOINT_MERGE_SQL = f"""
WITH new AS (
  SELECT DISTINCT run_id, s.step, tensor, i, j, value, m, v
  FROM mlp_params, (VALUES ({MERGED_STEP}), ({MERGED_STEP + 1})) s(step)
  WHERE run_id = {MERGED_RUN} AND mlp_params.step = {MERGED_STEP})
SELECT DISTINCT * FROM (
  SELECT run_id, step, tensor, i, j, value, m, v FROM mlp_params p
  WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.run_id = p.run_id AND new.step = p.step
                    AND new.tensor = p.tensor AND new.i = p.i AND new.j = p.j)
  UNION ALL
  SELECT run_id, CAST(step AS BIGINT), tensor, i, j, value, m, v FROM new)
"""


def mlp_checkpoint_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Save run 9000007's step-2000 state again (step 2000) and anew (step 2001), by key."""
    params = read_table(spark, folder, "mlp_params")
    table = VersionedTable(spark, run_folder(spark, "mlp_params"))
    table.write(params)
    state = params.where((F.col("run_id") == MERGED_RUN) & (F.col("step") == MERGED_STEP))
    updates = state.unionByName(state.withColumn("step", F.lit(MERGED_STEP + 1).cast("bigint")))
    return table.write(
        checkpoints.merge_by_key(table.read(), updates, ["run_id", "step", "tensor", "i", "j"])
    )


WORKER_SCALING_REPORT_SQL = """
WITH t AS (SELECT run_id, global_step, min(logged_at) AS since FROM step_log GROUP BY ALL),
s AS (SELECT run_id, max(global_step) - min(global_step) AS updates,
             (epoch_us(arg_max(since, global_step)) - epoch_us(arg_min(since, global_step))) / 1e6 AS seconds
      FROM t GROUP BY run_id)
SELECT lower(trim(kind, ' \t\n\r')) AS kind, workers, count(*) AS runs, CAST(sum(updates) AS BIGINT) AS updates,
       sum(seconds) AS seconds, sum(updates) / sum(seconds) AS updates_per_second
FROM train_runs JOIN s USING (run_id) WHERE seconds > 0 GROUP BY 1, 2
"""


def worker_scaling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether more workers make training faster: updates per second by kind and number of workers."""
    return runs.worker_scaling(_runs(spark, folder), _log(spark, folder))
