"""Training-run bookkeeping: settings, lineage, trace lines and run outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions import is_finite, normalized_text

LINE_COLUMNS = ["run_id", "worker", "local_step", "global_step", "loss", "weight", "bias"]


def distinct_lines(step_log: DataFrame) -> DataFrame:
    """Trace lines once each; lines differing only in logged_at are one line.

    The earliest logged_at of such a group is kept.
    """
    return step_log.groupBy(*LINE_COLUMNS).agg(F.min("logged_at").alias("logged_at"))


def bad_value(*cols: str):
    """True when any of ``cols`` is NaN or infinite (null is not bad)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c).isNotNull() & ~is_finite(c))
    return cond


def run_settings(runs: DataFrame) -> DataFrame:
    """Settings as trainers use them, with a validity flag."""
    kind = normalized_text("kind")
    valid = (
        kind.isin("linear", "mlp")
        & (F.col("learning_rate") > 0)
        & (F.col("train_steps") > 0)
        & (F.col("workers") >= 1)
        & (F.col("hidden_units").isNotNull() == (kind == F.lit("mlp")))
    )
    return runs.select(
        "run_id", kind.alias("kind"), "learning_rate",
        F.coalesce(F.col("batch_size"), F.lit(100)).cast("int").alias("batch_size"),
        "train_steps", "hidden_units", "workers", "resumed_from",
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def run_roots(runs: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Each run's chain root and depth, following ``resumed_from`` links.

    A link counts only when it names a run present in ``runs``.  Pointer
    jumping doubles the distance covered per pass, so a chain of length d
    takes about log2(d) joins.  Raises on a cycle.
    """
    ids = runs.select(F.col("run_id").alias("_p"))
    links = runs.select("run_id", "resumed_from").join(
        ids, F.col("resumed_from") == F.col("_p"), "left"
    ).select("run_id", F.when(F.col("_p").isNotNull(), F.col("_p")).alias("parent"))
    # state: run_id, anc (ancestor reached), dist (links followed), nxt (ancestor's parent)
    state = links.select("run_id", F.col("run_id").alias("anc"), F.lit(0).alias("dist"),
                         F.col("parent").alias("nxt"))
    limit = max_depth or 64
    for _ in range(limit):
        state = state.checkpoint(eager=True)
        if state.where(F.col("nxt").isNotNull()).limit(1).count() == 0:
            return state.select("run_id", F.col("anc").alias("root_run_id"), F.col("dist").alias("depth"))
        jump = state.select(F.col("run_id").alias("_j"), F.col("anc").alias("_janc"),
                            F.col("dist").alias("_jdist"), F.col("nxt").alias("_jnxt"))
        # from the ancestor's parent, jump as far as that run has already reached
        state = state.join(jump, F.col("nxt") == F.col("_j"), "left").select(
            "run_id",
            F.when(F.col("nxt").isNull(), F.col("anc")).otherwise(F.col("_janc")).alias("anc"),
            F.when(F.col("nxt").isNull(), F.col("dist"))
            .otherwise(F.col("dist") + F.lit(1) + F.col("_jdist")).alias("dist"),
            F.when(F.col("nxt").isNull(), F.lit(None)).otherwise(F.col("_jnxt")).alias("nxt"),
        )
    raise ValueError("resumed_from links form a cycle or a chain longer than the limit")


def run_lineage(runs: DataFrame, step_log: DataFrame) -> DataFrame:
    """Root, depth, the step range each run covered, and its chain's last step."""
    roots = run_roots(runs)
    ranges = step_log.where(F.col("global_step") > 0).groupBy("run_id").agg(
        F.min("global_step").alias("first_step"), F.max("global_step").alias("last_step")
    )
    per_run = roots.join(ranges, "run_id", "left")
    chain = per_run.groupBy("root_run_id").agg(F.max("last_step").alias("chain_last_step"))
    return per_run.join(chain, "root_run_id").select(
        "run_id", "root_run_id", F.col("depth").cast("int").alias("depth"), "first_step", "last_step",
        "chain_last_step",
    )


def final_line_struct():
    """Order lines by largest global_step, then largest local_step, then smallest worker."""
    return F.struct(F.col("global_step"), F.col("local_step"), (-F.col("worker")).alias("_w"))


def run_final_state(runs: DataFrame, step_log: DataFrame) -> DataFrame:
    """Per run: distinct lines, last step, overshoot, final values and status."""
    lines = distinct_lines(step_log)
    per = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("global_step").alias("last_step"),
        F.max_by(F.struct("loss", "weight", "bias"), final_line_struct()).alias("_f"),
        F.max(bad_value("loss", "weight", "bias").cast("int")).alias("_bad"),
    )
    j = runs.select("run_id", "train_steps").join(per, "run_id", "left")
    status = (
        F.when(F.col("lines").isNull(), F.lit("never_started"))
        .when(F.col("_bad") == 1, F.lit("diverged"))
        .when(F.col("last_step") < F.col("train_steps"), F.lit("stopped"))
        .otherwise(F.lit("done"))
    )
    over = F.when(F.col("last_step").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.greatest(F.col("last_step") - F.col("train_steps"), F.lit(0).cast("bigint"))
    )
    return j.select(
        "run_id", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"), "last_step",
        over.alias("overshoot"), F.col("_f.loss").alias("loss"), F.col("_f.weight").alias("weight"),
        F.col("_f.bias").alias("bias"), status.alias("status"),
    )


def worker_step_report(step_log: DataFrame) -> DataFrame:
    """Per run and worker: updates, step range, and steps raced with another worker."""
    lines = distinct_lines(step_log.where(F.col("global_step") > 0))
    per = lines.groupBy("run_id", "worker").agg(
        F.count(F.lit(1)).alias("lines"), F.min("global_step").alias("first_step"),
        F.max("global_step").alias("last_step"), F.max("local_step").alias("max_local_step"),
    )
    steps = lines.select("run_id", "worker", "global_step").distinct()
    shared = steps.groupBy("run_id", "global_step").agg(F.count(F.lit(1)).alias("_workers")).where(
        F.col("_workers") > 1
    )
    raced = steps.join(shared, ["run_id", "global_step"]).groupBy("run_id", "worker").agg(
        F.count(F.lit(1)).alias("raced")
    )
    return per.join(raced, ["run_id", "worker"], "left").select(
        "run_id", "worker", "lines", "first_step", "last_step", "max_local_step",
        F.coalesce(F.col("raced"), F.lit(0)).cast("bigint").alias("raced"),
    )


def training_trace(step_log: DataFrame) -> DataFrame:
    """Updates only (global_step > 0), each distinct line once, in trace schema."""
    lines = step_log.where(F.col("global_step") > 0).select(*LINE_COLUMNS).distinct()
    return lines.select(
        "run_id", F.col("worker").alias("shard"), "local_step", F.col("global_step").alias("step"),
        "loss", "weight", "bias",
    )


def loss_summary(step_log: DataFrame, every: int = 100) -> DataFrame:
    """The 'cost' curve: mean loss of distinct lines at every ``every``-th step."""
    lines = step_log.where(
        (F.col("global_step") > 0) & (F.col("global_step") % F.lit(every) == 0) & F.col("loss").isNotNull()
    ).select(*LINE_COLUMNS).distinct()
    return lines.groupBy("run_id", F.col("global_step").alias("step")).agg(
        F.avg("loss").alias("loss")
    ).select("run_id", "step", F.lit("cost").alias("tag"), "loss")


def diverged_runs(step_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose loss or parameters became NaN or infinite, with where it began."""
    flagged = step_log.withColumn("_bad", bad_value("loss", "weight", "bias"))
    bad = flagged.where("_bad").groupBy("run_id").agg(
        F.min("global_step").alias("first_bad_step"),
        F.count_distinct(*[F.col(c) for c in LINE_COLUMNS + ["logged_at"]]).alias("_distinct"),
    )
    exact = flagged.where("_bad").select(*LINE_COLUMNS, "logged_at").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bad_lines")
    )
    good = flagged.where(~F.col("_bad")).select("run_id", "global_step")
    last_good = good.join(bad.select("run_id", "first_bad_step"), "run_id").where(
        F.col("global_step") < F.col("first_bad_step")
    ).groupBy("run_id").agg(F.max("global_step").alias("last_good_step"))
    return (
        bad.join(exact, "run_id")
        .join(last_good, "run_id", "left")
        .join(runs.select("run_id", "learning_rate"), "run_id", "left")
        .select("run_id", "learning_rate", "first_bad_step", "last_good_step", "bad_lines")
    )


def worker_scaling(train_runs: DataFrame, step_log: DataFrame) -> DataFrame:
    """Updates per second by kind of model and number of workers.

    A run counts from its smallest to its largest logged step; a step's time is
    its earliest line's, so repeated and late copies of a line change nothing.
    """
    time = F.unix_micros("logged_at")
    spans = step_log.groupBy("run_id").agg(
        F.min(F.struct("global_step", time.alias("t"))).alias("a"), F.max(F.struct("global_step", (-time).alias("t"))).alias("b"))
    spans = spans.select("run_id", (F.col("b.global_step") - F.col("a.global_step")).alias("updates"),
                         ((-F.col("b.t") - F.col("a.t")) / 1e6).alias("seconds")).where("seconds > 0")
    total = train_runs.select("run_id", normalized_text("kind").alias("kind"), "workers").join(spans, "run_id")
    return total.groupBy("kind", "workers").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("updates").alias("updates"), F.sum("seconds").alias("seconds"),
    ).withColumn("updates_per_second", F.col("updates") / F.col("seconds"))
