"""Operators on small built rows, including nulls, NaN, repeats and bad values."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardfit.operators import checkpoints, digits, regression_data, runs
from shardfit.operators.feed import later_minimum


def test_later_minimum_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vals = rng.integers(0, 1000, 400)
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "k long, v long").repartition(5)
    for parts in (1, 4, 16):
        got = {r["k"]: r["later"] for r in later_minimum(df, "k", "v", "later", partitions=parts).collect()}
        for i in range(400):
            want = int(vals[i + 1:].min()) if i < 399 else None
            assert got[i] == want


def test_run_roots_follow_chains_and_reject_cycles(spark):
    chain = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, None)],
                                  "run_id long, resumed_from long")
    got = {r["run_id"]: (r["root_run_id"], r["depth"]) for r in runs.run_roots(chain).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (6, 0)}
    cycle = spark.createDataFrame([(1, 2), (2, 1)], "run_id long, resumed_from long")
    with pytest.raises(ValueError):
        runs.run_roots(cycle, max_depth=6).collect()


def test_merge_replaces_by_key_and_is_idempotent(spark):
    cur = spark.createDataFrame([(1, 10, 0.1), (1, 10, 0.1), (1, 20, 0.2), (2, 10, 0.3)],
                                "run_id long, step long, w double")
    upd = spark.createDataFrame([(1, 20, 0.25), (3, 5, 0.5)], "run_id long, step long, w double")
    once = checkpoints.merge_by_key(cur, upd, ["run_id", "step"])
    twice = checkpoints.merge_by_key(once, upd, ["run_id", "step"])
    want = [(1, 10, 0.1), (1, 20, 0.25), (2, 10, 0.3), (3, 5, 0.5)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_saved_state_check_statuses(spark):
    rows = []
    for i in range(784):
        for j in range(2):
            rows.append((1, 0, "hid_w", i, j, 0.1, 0.0, 0.0))
    rows += [(1, 0, "hid_b", 0, 0, 0.0, 0.0, 0.0)]                                   # one missing
    rows += [(1, 0, "sm_w", i, j, 0.1, 0.0, 0.0) for i in range(2) for j in range(10)]
    rows += [(1, 0, "sm_w", 0, 0, 0.1, 0.0, 0.0)]                                     # repeated entry
    rows += [(1, 0, "sm_b", 0, j, float("nan") if j == 3 else 0.0, 0.0, 0.0) for j in range(10)]
    params = spark.createDataFrame(rows, "run_id long, step long, tensor string, i int, j int, value double, m double, v double")
    runs_df = spark.createDataFrame([(1, 2)], "run_id long, hidden_units int")
    got = {r["tensor"]: (r["rows"], r["distinct"], r["expected"], r["status"])
           for r in checkpoints.mlp_state_check(params, runs_df).collect()}
    assert got["hid_w"] == (1568, 1568, 1568, "ok")
    assert got["hid_b"] == (1, 1, 2, "incomplete")
    assert got["sm_w"] == (21, 20, 20, "extra")
    assert got["sm_b"] == (10, 10, 10, "bad_value")


def test_image_status_order_and_split(spark):
    px = bytearray(784)
    rows = [(1, " Train ", 3, 28, 28, px), (1, " Train ", 3, 28, 28, px), (2, "VALIDATION ", 4, 27, 28, bytearray(756)),
            (3, None, None, 28, 28, px), (4, "test", 10, 28, 28, px), (5, "train", -1, 28, 28, bytearray(700)),
            (6, "Holdout", 2, 28, 28, px)]
    df = spark.createDataFrame(rows, "image_id long, split string, label int, height int, width int, pixels binary")
    got = {r["image_id"]: (r["status"], r["split"]) for r in digits.image_status(df).collect()}
    assert got == {1: ("ok", "train"), 2: ("bad_size", "validation"), 3: ("no_label", None),
                   4: ("bad_label", "test"), 5: ("short_pixels", "train"), 6: ("ok", "holdout")}


def test_quality_report_reasons(spark):
    nan, inf = float("nan"), float("inf")
    when = dt.datetime(2026, 3, 1)
    rows = [(1, 7, 0.5, 1.0), (1, 7, 0.5, 1.0), (2, 7, None, 1.0), (3, 7, nan, 1.0), (4, 7, 0.2, inf),
            (5, 7, 12.0, 3.0), (6, 7, 1.0, 2.0), (7, 8, 0.0, -1.0)]
    df = spark.createDataFrame([r + (when, None) for r in rows],
                               "point_id long, series_id long, x float, y float, recorded_at timestamp, source string")
    got = {r["series_id"]: tuple(r)[1:] for r in regression_data.quality_report(df).collect()}
    assert got[7] == (7, 6, 1, 1, 2, 1, 2)
    assert got[8] == (1, 1, 0, 0, 0, 0, 1)
    usable = sorted(r["point_id"] for r in regression_data.usable_points(df).collect())
    assert usable == [1, 6, 7]
    assert regression_data.usable_points(df.withColumn("x", F.col("x"))).count() == 3
