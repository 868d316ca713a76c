"""Run reports and linear scoring on a few rows, with answers worked out by hand."""

import datetime as dt

import pytest

from shardfit.operators import linear, runs

INF, NAN = float("inf"), float("nan")
LOG = "run_id long, worker int, local_step long, global_step long, loss double, weight double, bias double, logged_at timestamp"
RUNS = ("run_id long, kind string, learning_rate double, batch_size int, train_steps long, hidden_units int, workers int, "
        "resumed_from long")


def at(second):
    return dt.datetime(2026, 3, 1) + dt.timedelta(seconds=second)


@pytest.fixture()
def log(spark):
    # made up: run 1 starts with a line for step 0, both workers report step 2, one line is
    # repeated later, and it overshoots; run 2 diverges
    rows = [(1, 0, 0, 0, 9.0, 0.0, 0.0, at(0)), (1, 0, 1, 1, 4.0, 0.1, 0.2, at(1)), (1, 0, 2, 2, 3.0, 0.2, 0.3, at(2)),
            (1, 1, 1, 2, 1.0, 0.3, 0.4, at(2)), (1, 1, 1, 2, 1.0, 0.3, 0.4, at(60)), (1, 1, 2, 4, 0.5, 0.5, 0.6, at(5)),
            (2, 0, 1, 1, 1.0, 1.0, 1.0, at(0)), (2, 0, 2, 2, INF, 9.0, 9.0, at(1)), (2, 0, 3, 3, NAN, NAN, NAN, at(2)), (2, 0, 3, 3, NAN, NAN, NAN, at(3))]
    return spark.createDataFrame(rows, LOG)


@pytest.fixture()
def table(spark):
    rows = [(1, " Linear\t", 0.1, None, 3, None, 2, None), (2, "linear", 5.0, 50, 10, None, 1, 1), (3, "MLP", 0.01, 10, 10, 32, 2, None),
            (4, "mlp", 0.01, 10, 10, None, 2, None), (5, "linear", 0.0, 10, 10, None, 2, None), (6, "tree", 0.1, 10, 10, None, 2, None)]
    return spark.createDataFrame(rows, RUNS)


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_trace_and_loss_curve(log):
    trace = rows_of(runs.training_trace(log.where("run_id = 1")))
    assert trace == [(1, 0, 1, 1, 4.0, 0.1, 0.2), (1, 0, 2, 2, 3.0, 0.2, 0.3), (1, 1, 1, 2, 1.0, 0.3, 0.4), (1, 1, 2, 4, 0.5, 0.5, 0.6)]
    assert rows_of(runs.loss_summary(log.where("run_id = 1"), every=2)) == [(1, 2, "cost", 2.0), (1, 4, "cost", 0.5)]


def test_settings(table):
    got = {r.run_id: (r.kind, r.batch_size, r.valid) for r in runs.run_settings(table).collect()}
    assert got == {1: ("linear", 100, True), 2: ("linear", 50, True), 3: ("mlp", 10, True), 4: ("mlp", 10, False),
                   5: ("linear", 10, False), 6: ("tree", 10, False)}


def test_final_states(log, table):
    got = {r.run_id: tuple(r)[1:] for r in runs.run_final_state(table, log).collect()}
    assert got[1] == (5, 4, 1, 0.5, 0.5, 0.6, "done")
    assert got[2][:3] == (3, 3, 0) and got[2][-1] == "diverged"
    assert got[3] == (0, None, None, None, None, None, "never_started")


def test_workers(log, table):
    assert rows_of(runs.worker_step_report(log.where("run_id = 1"))) == [(1, 0, 2, 1, 2, 2, 1), (1, 1, 2, 2, 4, 2, 1)]
    # run 1 takes 4 updates in 5 seconds, run 2 takes 2 in 2
    assert rows_of(runs.worker_scaling(table, log)) == [("linear", 1, 1, 2, 2.0, 1.0), ("linear", 2, 1, 4, 5.0, 0.8)]


def test_divergence(log, table):
    assert rows_of(runs.diverged_runs(log, table)) == [(2, 5.0, 2, 1, 3)]


def test_linear_scoring(spark):
    points = spark.createDataFrame([(1, 0.0, 1.0), (1, 2.0, 3.0), (2, 1.0, 1.0)], "series_id long, x double, y double")
    # 2x + 1 gives 1, 5 and 3
    assert sorted(r.prediction for r in linear.predict(points, 2.0, 1.0).collect()) == [1.0, 3.0, 5.0]
    assert {r.series_id: r.mse for r in linear.mean_squared_error(points, 2.0, 1.0, ["series_id"]).collect()} == {1: 2.0, 2: 4.0}


def test_stable_rates(spark):
    # all x = 0: the largest eigenvalue of 2·[[0, 0], [0, 1]] is 2; all x = 2: that of 2·[[4, 2], [2, 1]] is 10
    points = spark.createDataFrame([(1, 0.0, 1.0), (2, 2.0, 1.0), (2, 2.0, 5.0), (3, 9.0, 0.0)], "series_id long, x double, y double")
    got = {r.series_id: (r.lambda_max, r.max_rate, r.stable) for r in linear.stable_rate(linear.moments(points, ["series_id"]), ["series_id"]).collect()}
    assert got == {1: (2.0, 1.0, True), 2: (10.0, 0.2, True), 3: (164.0, pytest.approx(2 / 164), False)}
