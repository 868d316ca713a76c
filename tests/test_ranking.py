from pyspark.sql import functions as F

from shardfit.operators.batching import assign_shards, sequential_batches, shuffled_batches
from shardfit.operators.ranking import with_position


def _ids(spark, n, parts):
    # sparse, unordered keys spread over several input partitions
    return spark.range(n).select((F.col("id") * 7919 % 100003).alias("k")).repartition(parts)


def test_position_is_dense_and_independent_of_partitioning(spark):
    runs = []
    for parts in (1, 3, 8):
        df = with_position(_ids(spark, 1000, parts), ["k"], pos="pos", total="n")
        rows = sorted((r["k"], r["pos"], r["n"]) for r in df.collect())
        runs.append(rows)
    assert runs[0] == runs[1] == runs[2]
    assert [r[1] for r in runs[0]] == list(range(1000))
    assert {r[2] for r in runs[0]} == {1000}


def test_position_of_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert with_position(df, ["k"]).count() == 0


def test_shards_contiguous_and_balanced(spark):
    df = assign_shards(_ids(spark, 1001, 4), ["k"], 2)
    rows = sorted((r["k"], r["shard"]) for r in df.collect())
    shards = [s for _, s in rows]
    assert shards == sorted(shards)
    assert abs(shards.count(0) - shards.count(1)) <= 1


def test_incomplete_batches_dropped(spark):
    # shards of 0, 99, 100 and 101 rows
    for n, kept in ((0, 0), (198, 0), (200, 200), (202, 200)):
        df = sequential_batches(_ids(spark, n, 2), ["k"], 2, 100)
        rows = df.collect()
        assert len(rows) == kept
        sizes = {}
        for r in rows:
            sizes[(r["shard"], r["batch"])] = sizes.get((r["shard"], r["batch"]), 0) + 1
        assert all(v == 100 for v in sizes.values())


def test_shuffle_holds_each_row_once_per_epoch(spark):
    df = shuffled_batches(spark.range(250).withColumnRenamed("id", "image_id"), "image_id", 3, 42, 100)
    rows = df.collect()
    assert len(rows) == 700  # 750 positions, the incomplete final batch dropped
    per_epoch = {}
    for r in rows:
        per_epoch.setdefault(r["epoch"], []).append(r["image_id"])
    assert sorted(per_epoch[0]) == list(range(250))
    assert sorted(per_epoch[1]) == list(range(250))
    first = sorted((r["position"], r["image_id"]) for r in rows if r["epoch"] == 0)
    second = sorted((r["position"], r["image_id"]) for r in rows if r["epoch"] == 1)
    assert [i for _, i in first] != [i for _, i in second]
    spanning = {r["batch"] for r in rows if r["epoch"] == 0} & {r["batch"] for r in rows if r["epoch"] == 1}
    assert spanning  # batch 2 holds the end of epoch 0 and the start of epoch 1


def test_repeated_key_spreads_over_ranges(spark):
    # a third of the rows share one key
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id")).alias("k"))
    ranked = with_position(df, ["k"], pos="pos", partitions=6)
    rows = sorted((r["pos"], r["k"]) for r in ranked.collect())
    assert [p for p, _ in rows] == list(range(3000))
    keys = [k for _, k in rows]
    assert keys == sorted(keys)


def test_first_epoch_prefix_from_smallest_keys(spark):
    from shardfit.plans.digits import _smallest_keys

    keys = spark.range(20000).withColumnRenamed("id", "image_id")
    full = shuffled_batches(keys, "image_id", 1, 42, 100).where(F.col("batch") < 30)
    small = shuffled_batches(_smallest_keys(keys, 20000, 3000, 42), "image_id", 1, 42, 100).where(F.col("batch") < 30)
    a = sorted((r["position"], r["image_id"]) for r in full.collect())
    b = sorted((r["position"], r["image_id"]) for r in small.collect())
    assert a == b and len(a) == 3000
