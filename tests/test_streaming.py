import datetime as dt
import glob
import itertools
import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shardfit.sources.buckets import BucketedTable
from shardfit.sources.tables import stream_table
from shardfit.streaming import feed, online_linear


_ARRIVALS = itertools.count()
_FIRST_ARRIVAL = time.time() - 10_000


def _arrive(table, path):
    """Write a stream input file with its own, later modification time.

    A file stream takes new files oldest first; files written within the same
    millisecond would otherwise arrive in listing order.
    """
    pq.write_table(table, path)
    t = _FIRST_ARRIVAL + next(_ARRIVALS)
    os.utime(path, (t, t))


def _write_parts(folder, name, table, cuts):
    root = os.path.join(folder, f"{name}.parquet")
    os.makedirs(root, exist_ok=True)
    start = 0
    for i, end in enumerate(cuts + [table.num_rows]):
        _arrive(table.slice(start, end - start), os.path.join(root, f"part-{i:03d}.parquet"))
        start = end


def _events(n=1050, seed=1):
    rng = np.random.default_rng(seed)
    ids = np.arange(n, dtype=np.int64)
    ids = ids[ids != 333]  # batch 3 holds 99 rows and is never used
    return pa.table({"event_id": ids, "user_id": rng.integers(0, 1000, len(ids)),
                     "value": rng.random(len(ids)) * 100})


def _events_answer(t, steps=100):
    d = t.to_pandas()
    d["x"] = d["value"] / 100
    d["y"] = 0.68 * d["x"] + 1.2 + (np.fmod(d["user_id"], 11) - 5) / 100
    d["b"] = d["event_id"] // 100
    w = b = 0.0
    done = 0
    for _, g in d.groupby("b"):
        if len(g) != 100 or done == steps:
            continue
        e = w * g["x"].to_numpy() + b - g["y"].to_numpy()
        w, b = w - 0.2 * np.mean(e * g["x"].to_numpy()), b - 0.2 * np.mean(e)
        done += 1
    return done, w, b


def test_online_events_over_files_restart_and_replay(spark, scratch):
    t = _events()
    src = os.path.join(scratch, "src")
    _write_parts(src, "events", t.slice(0, 450), [150, 310])
    state = os.path.join(scratch, "state")
    stream = stream_table(spark, src, "events", max_files_per_trigger=1)
    online_linear.fit_events_online(stream, state)
    # more files arrive; the same state folder resumes where it stopped
    _arrive(t.slice(450, 400), os.path.join(src, "events.parquet", "part-100.parquet"))
    _arrive(t.slice(850), os.path.join(src, "events.parquet", "part-101.parquet"))
    stream = stream_table(spark, src, "events", max_files_per_trigger=1)
    step, w, b = online_linear.fit_events_online(stream, state)
    want = _events_answer(t)
    assert step == want[0] == 9
    assert w == pytest.approx(want[1], abs=1e-12) and b == pytest.approx(want[2], abs=1e-12)
    again = online_linear.fit_events_online(stream_table(spark, src, "events"), state)
    assert again == (step, w, b)


def _feed_rows():
    # made-up feed for the test: batch 1 arrives in two parts, batch 2 is redelivered,
    # batch 3 lacks a row, batch 4 arrives late but first-arrived before batch 5
    base = dt.datetime(2026, 3, 1)
    rows = []

    def add(batch, row_no, minute, producer=0, x=None, y=None):
        xv = float(x) if x is not None else (row_no / 100)
        yv = float(y) if y is not None else 0.68 * xv + 1.2 + (row_no % 7 - 3) / 50
        rows.append((batch, row_no, producer, xv, yv, base, base + dt.timedelta(minutes=minute)))

    for r in range(100):
        add(1, r, 1 if r < 50 else 30)
        add(2, r, 2)
        add(2, r, 40, producer=1)
        if r != 13:
            add(3, r, 3)
        add(5, r, 5)
        add(4, r, 4 if r == 0 else 50)
    rows.sort(key=lambda r: r[6])
    schema = pa.schema([("batch_id", pa.int64()), ("row_no", pa.int32()), ("producer", pa.int32()),
                        ("x", pa.float32()), ("y", pa.float32()), ("produced_at", pa.timestamp("us", "UTC")),
                        ("arrived_at", pa.timestamp("us", "UTC"))])
    cols = list(zip(*rows))
    return pa.table([pa.array(c, schema.field(i).type) for i, c in enumerate(cols)], schema=schema)


def test_online_feed_orders_by_first_arrival(spark, scratch):
    t = _feed_rows()
    src = os.path.join(scratch, "src")
    _write_parts(src, "xy_feed", t, [])
    step, w, b, last, skipped = online_linear.fit_feed_online(stream_table(spark, src, "xy_feed"),
                                                              os.path.join(scratch, "s"))
    d = t.to_pandas()
    order = [1, 2, 4, 5]
    ww = bb = 0.0
    for batch in order:
        g = d[d.batch_id == batch].drop_duplicates("row_no")
        x, y = g["x"].to_numpy(float), g["y"].to_numpy(float)
        e = ww * x + bb - y
        ww, bb = ww - 0.2 * np.mean(e * x), bb - 0.2 * np.mean(e)
    assert (step, last, skipped) == (4, 5, 1)
    assert w == pytest.approx(ww, abs=1e-12) and b == pytest.approx(bb, abs=1e-12)


def test_feed_upsert_first_delivery_wins(spark, scratch):
    t = _feed_rows()
    src = os.path.join(scratch, "src")
    _write_parts(src, "xy_feed", t, [120, 300, 450])
    state = os.path.join(scratch, "s")
    out = feed.upsert_feed(stream_table(spark, src, "xy_feed", max_files_per_trigger=1), state)
    rows = {(r["batch_id"], r["row_no"]): r for r in out.collect()}
    assert len(rows) == 499
    assert rows[(2, 10)]["producer"] == 0
    # the table holds each row once, as replaced buckets are gone
    assert spark.read.parquet(f"{state}/table/rows").count() == 499
    again = feed.upsert_feed(stream_table(spark, src, "xy_feed"), state)
    assert again.count() == 499
    whole = spark.read.parquet(os.path.join(src, "xy_feed.parquet"))
    batch = {tuple(r) for r in feed.first_deliveries(feed._typed(whole)).collect()}
    assert {tuple(r) for r in again.select(*feed.FEED_COLUMNS).collect()} == batch


def test_trace_progress_counts_distinct_lines(spark, scratch):
    base = dt.datetime(2026, 3, 1)
    lines = [(1, 0, 1, 1, 0.5, 0.1, 0.2, base), (1, 0, 1, 1, 0.5, 0.1, 0.2, base),
             (1, 1, 1, 1, 0.6, 0.1, 0.2, base + dt.timedelta(seconds=5)),
             (1, 0, 2, 3, 0.4, 0.1, 0.2, base + dt.timedelta(seconds=1)),
             (1, 0, 2, 3, 0.4, 0.1, 0.2, base + dt.timedelta(seconds=9)),
             (2, 0, 1, 1, None, None, None, base)]
    schema = pa.schema([("run_id", pa.int64()), ("worker", pa.int32()), ("local_step", pa.int64()),
                        ("global_step", pa.int64()), ("loss", pa.float64()), ("weight", pa.float64()),
                        ("bias", pa.float64()), ("logged_at", pa.timestamp("us", "UTC"))])
    cols = list(zip(*lines))
    t = pa.table([pa.array(c, schema.field(i).type) for i, c in enumerate(cols)], schema=schema)
    src = os.path.join(scratch, "src")
    _write_parts(src, "step_log", t, [2, 4])
    out = feed.trace_progress(stream_table(spark, src, "step_log", max_files_per_trigger=1),
                              os.path.join(scratch, "s"))
    # keyed state is in RocksDB, whose snapshots are zip files
    assert glob.glob(f"{scratch}/s/_lines/state/**/*.zip", recursive=True)
    got = {r["run_id"]: r for r in out.collect()}
    assert got[1]["lines"] == 3 and got[1]["last_step"] == 3 and got[1]["latest_loss"] == 0.4
    assert got[1]["last_logged_at"].replace(tzinfo=None) == base + dt.timedelta(seconds=9)
    assert got[2]["latest_loss"] is None


def test_feed_scoring_over_files(spark, scratch):
    t = _feed_rows()
    src = os.path.join(scratch, "src")
    _write_parts(src, "xy_feed", t, [100, 250, 420])
    out = feed.score_feed(stream_table(spark, src, "xy_feed", max_files_per_trigger=1),
                          os.path.join(scratch, "s"), 0.5, 1.0)
    d = t.to_pandas().sort_values(["arrived_at", "producer"]).drop_duplicates(["batch_id", "row_no"])
    d["e"] = 0.5 * d["x"].astype(float) + 1.0 - d["y"].astype(float)
    want = d.groupby("batch_id")["e"].agg(lambda e: float(np.mean(e * e)))
    got = {r["batch_id"]: (r["n"], r["mse"]) for r in out.collect()}
    assert set(got) == set(want.index)
    for b, mse in want.items():
        assert got[b][1] == pytest.approx(mse, abs=1e-12)


def test_bucketed_table(spark, scratch):
    schema = spark.createDataFrame([], "key long, value string").schema
    rows = lambda *r: spark.createDataFrame(list(r), "key long, value string").withColumn("bucket", F.floor(F.col("key") / 10))
    first = lambda df: df.groupBy("key").agg(F.min("value").alias("value")).withColumn("bucket", F.floor(F.col("key") / 10))
    seen = lambda table, **k: sorted(tuple(r) for r in table.read(**k).select("key", "value").collect())
    table = BucketedTable(spark, scratch, schema)
    assert seen(table) == [] and table.version() == 0
    table.merge(1, rows((1, "b"), (25, "b"), (-3, "b")), first)
    table.merge(2, rows((1, "a"), (2, "c")), first)
    table.merge(2, rows((1, "0"), (2, "0")), first)  # a repeated merge
    want = [(-3, "b"), (1, "a"), (2, "c"), (25, "b")]
    assert seen(table) == want and seen(table, since=1) == want[1:3]
    later = BucketedTable(spark, scratch, schema)
    later.merge(3, rows((25, "a"), (25, "d")), first)
    assert seen(later) == [*want[:3], (25, "a")]
    assert spark.read.parquet(f"{scratch}/rows").where("key = 25").count() == 2  # another run's folder stays
    later.merge(4, rows((7, "z")))
    assert seen(later) == [(-3, "b"), (7, "z"), (25, "a")]


def test_online_feed_restart_equals_uninterrupted(spark, scratch):
    t = _feed_rows()
    cuts = [120, 300, 450]
    whole = os.path.join(scratch, "whole")
    _write_parts(whole, "xy_feed", t, cuts)
    straight = online_linear.fit_feed_online(stream_table(spark, whole, "xy_feed", max_files_per_trigger=1),
                                             os.path.join(scratch, "s1"))
    part = os.path.join(scratch, "part")
    _write_parts(part, "xy_feed", t.slice(0, 300), [120])
    state = os.path.join(scratch, "s2")
    online_linear.fit_feed_online(stream_table(spark, part, "xy_feed", max_files_per_trigger=1), state)
    root = os.path.join(part, "xy_feed.parquet")
    _arrive(t.slice(300, 150), os.path.join(root, "part-100.parquet"))
    _arrive(t.slice(450), os.path.join(root, "part-101.parquet"))
    resumed = online_linear.fit_feed_online(stream_table(spark, part, "xy_feed", max_files_per_trigger=1), state)
    assert resumed[0] == straight[0] and resumed[3:] == straight[3:]
    assert resumed[1] == pytest.approx(straight[1], abs=1e-12) and resumed[2] == pytest.approx(straight[2], abs=1e-12)


def test_online_events_do_not_depend_on_arrival(spark, scratch):
    t = _events()
    want = _events_answer(t)
    for name, parts in (("low", [t.slice(0, 500), t.slice(500)]), ("high", [t.slice(500), t.slice(0, 500)])):
        root = os.path.join(scratch, name, "events.parquet")
        os.makedirs(root)
        for i, part in enumerate(parts):
            _arrive(part, os.path.join(root, f"part-{i}.parquet"))
        stream = stream_table(spark, os.path.join(scratch, name), "events", max_files_per_trigger=1)
        step, w, b = online_linear.fit_events_online(stream, os.path.join(scratch, name, "state"))
        assert step == want[0]
        assert w == pytest.approx(want[1], abs=1e-12) and b == pytest.approx(want[2], abs=1e-12)


def test_online_events_drop_a_batch_that_gets_a_row_too_many(spark, scratch):
    t = _events(300)
    extra = pa.table({"event_id": [150], "user_id": [1], "value": [5.0]})
    root = os.path.join(scratch, "events.parquet")
    os.makedirs(root)
    _arrive(t, os.path.join(root, "part-0.parquet"))
    _arrive(extra, os.path.join(root, "part-1.parquet"))
    stream = stream_table(spark, scratch, "events", max_files_per_trigger=1)
    step, w, b = online_linear.fit_events_online(stream, os.path.join(scratch, "state"))
    want = _events_answer(pa.concat_tables([t, extra.cast(t.schema)]))
    assert step == want[0] == 2
    assert w == pytest.approx(want[1], abs=1e-12) and b == pytest.approx(want[2], abs=1e-12)


def test_online_feed_order_does_not_depend_on_files(spark, scratch):
    for name, cuts in (("one", []), ("four", [120, 300, 450])):
        src = os.path.join(scratch, name)
        _write_parts(src, "xy_feed", _feed_rows(), cuts)
        state = os.path.join(scratch, name, "state")
        online_linear.fit_feed_online(stream_table(spark, src, "xy_feed", max_files_per_trigger=1), state)
        trace = online_linear.OnlineState(spark, state).trace().orderBy("step").collect()
        assert [r["batch_id"] for r in trace] == [1, 2, 4, 5]
