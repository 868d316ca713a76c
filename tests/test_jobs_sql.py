"""Every job that has result SQL beside it agrees with that SQL run in DuckDB."""

import os

import duckdb
import pytest

from shardfit.plans import digits, events, regression, runs, streams
from tests.conftest import same_rows

TABLES = ["xy_points", "xy_feed", "digit_images", "train_runs", "step_log", "linear_params", "mlp_params",
          "events", "embeddings", "lineitem", "idx_files"]

JOBS = [
    (regression, "affine_label", "AFFINE_LABEL_SQL"),
    (regression, "xy_quality_report", "XY_QUALITY_REPORT_SQL"),
    (regression, "assign_shards", "ASSIGN_SHARDS_SQL"),
    (regression, "sequential_batches", "SEQUENTIAL_BATCHES_SQL"),
    (regression, "pack_batches", "PACK_BATCHES_SQL"),
    (regression, "linear_predict", "LINEAR_PREDICT_SQL"),
    (regression, "mean_squared_error", "MEAN_SQUARED_ERROR_SQL"),
    (regression, "linear_gradient", "LINEAR_GRADIENT_SQL"),
    (regression, "series_moments", "SERIES_MOMENTS_SQL"),
    (regression, "stable_rate_per_series", "STABLE_RATE_PER_SERIES_SQL"),
    (regression, "linear_least_squares", "LINEAR_LEAST_SQUARES_SQL"),
    (regression, "fit_linear", "FIT_LINEAR_SQL"),
    (regression, "fit_linear_per_series", "FIT_LINEAR_PER_SERIES_SQL"),
    (regression, "minibatch_moments", "MINIBATCH_MOMENTS_SQL"),
    (regression, "shard_report", "SHARD_REPORT_SQL"),
    (regression, "linear_cluster_fit", "LINEAR_CLUSTER_FIT_SQL"),
    (regression, "linear_cluster_trace", "LINEAR_CLUSTER_TRACE_SQL"),
    (regression, "resume_linear_fit", "RESUME_LINEAR_FIT_SQL"),
    (regression, "fit_linear_data_parallel", "FIT_LINEAR_DATA_PARALLEL_SQL"),
    (regression, "fit_linear_async", "FIT_LINEAR_ASYNC_SQL"),
    (regression, "checkpoint_loss_curve", "CHECKPOINT_LOSS_CURVE_SQL"),
    (regression, "fit_convergence_report", "FIT_CONVERGENCE_REPORT_SQL"),
    (regression, "linear_backtest", "LINEAR_BACKTEST_SQL"),
    (events, "events_gradient_check", "EVENTS_GRADIENT_CHECK_SQL"),
    (events, "events_minibatch_fit", "EVENTS_MINIBATCH_FIT_SQL"),
    (events, "events_two_shard_fit", "EVENTS_TWO_SHARD_FIT_SQL"),
    (events, "events_data_parallel_fit", "EVENTS_DATA_PARALLEL_FIT_SQL"),
    (events, "lineitem_linear_fit", "LINEITEM_LINEAR_FIT_SQL"),
    (digits, "scale_pixels", "SCALE_PIXELS_SQL"),
    (digits, "one_hot_labels", "ONE_HOT_LABELS_SQL"),
    (digits, "digit_image_check", "DIGIT_IMAGE_CHECK_SQL"),
    (digits, "holdout_split", "HOLDOUT_SPLIT_SQL"),
    (digits, "shuffled_batches_job", "SHUFFLED_BATCHES_SQL"),
    (digits, "prepare_digit_training_set", "PREPARE_DIGIT_TRAINING_SET_SQL"),
    (digits, "hidden_activations", "HIDDEN_ACTIVATIONS_SQL"),
    (digits, "mlp_predict", "MLP_PREDICT_SQL"),
    (digits, "cross_entropy_by_split", "CROSS_ENTROPY_BY_SPLIT_SQL"),
    (digits, "mlp_checkpoint_eval", "MLP_CHECKPOINT_EVAL_SQL"),
    (digits, "digit_confusion_report", "DIGIT_CONFUSION_REPORT_SQL"),
    (digits, "mlp_gradient", "MLP_GRADIENT_SQL"),
    (digits, "mlp_adam_step", "MLP_ADAM_STEP_SQL"),
    (runs, "run_settings", "RUN_SETTINGS_SQL"),
    (runs, "run_lineage", "RUN_LINEAGE_SQL"),
    (runs, "run_final_state", "RUN_FINAL_STATE_SQL"),
    (runs, "worker_step_report", "WORKER_STEP_REPORT_SQL"),
    (runs, "worker_scaling_report", "WORKER_SCALING_REPORT_SQL"),
    (runs, "training_trace", "TRAINING_TRACE_SQL"),
    (runs, "loss_summary", "LOSS_SUMMARY_SQL"),
    (runs, "diverged_runs", "DIVERGED_RUNS_SQL"),
    (runs, "latest_linear_checkpoint", "LATEST_LINEAR_CHECKPOINT_SQL"),
    (runs, "linear_checkpoint_merge", "LINEAR_CHECKPOINT_MERGE_SQL"),
    (runs, "mlp_checkpoint_check", "MLP_CHECKPOINT_CHECK_SQL"),
    (runs, "mlp_checkpoint_merge", "MLP_CHECKPOINT_MERGE_SQL"),
    (streams, "events_online_fit", "EVENTS_ONLINE_FIT_SQL"),
    (streams, "linear_online_fit", "LINEAR_ONLINE_FIT_SQL"),
    (streams, "linear_online_trace", "LINEAR_ONLINE_TRACE_SQL"),
    (streams, "feed_upsert", "FEED_UPSERT_SQL"),
    (streams, "stream_feed_scoring", "STREAM_FEED_SCORING_SQL"),
    (streams, "step_log_stream_progress", "STEP_LOG_STREAM_PROGRESS_SQL"),
    (streams, "feed_batch_report", "FEED_BATCH_REPORT_SQL"),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, data_root, folder_name, module, job, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    df = getattr(module, job)(spark, folder)
    res = _duck(folder).execute(getattr(module, sql))
    assert [d[0] for d in res.description] == df.columns
    same_rows(df.collect(), res.fetchall(), tol=1e-9)
