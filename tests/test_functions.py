import numpy as np
from pyspark.sql import functions as F

from shardfit.functions import hash_uniform, is_finite, normalized_text, one_hot
from shardfit.functions.pixels import int_pixels, unit_pixels


def test_hash_uniform_is_reproducible(spark):
    df = spark.range(3).select(hash_uniform(F.lit(42), F.col("id")).alias("u"))
    got = [r["u"] for r in df.orderBy("u").collect()]
    # values of md5('42:<id>') read as 8 hex digits over 2**32
    assert np.allclose(sorted(got), sorted([0.660528647, 0.347867112, 0.468102446]), atol=1e-9)


def test_is_finite_and_text(spark):
    df = spark.createDataFrame(
        [(1.0, " Train "), (float("nan"), "VALIDATION "), (float("inf"), None), (None, "test")],
        "x double, s string",
    )
    rows = df.select(is_finite("x").alias("f"), normalized_text("s").alias("t")).collect()
    assert [r["f"] for r in rows] == [True, False, False, False]
    assert [r["t"] for r in rows] == ["train", "validation", None, "test"]


def test_one_hot(spark):
    df = spark.createDataFrame([(0,), (9,), (3,)], "label int")
    got = [r[0] for r in df.select(one_hot("label")).collect()]
    assert got[0][0] == 1.0 and sum(got[0]) == 1.0
    assert got[1][9] == 1.0 and sum(got[1]) == 1.0
    assert got[2] == [0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_pixels_scaled_in_stored_order(spark):
    df = spark.createDataFrame([(bytearray([0, 1, 255, 128]),), (bytearray([7]),)], "p binary")
    rows = df.select(unit_pixels("p").alias("u"), int_pixels("p").alias("i")).collect()
    assert rows[0]["i"] == [0, 1, 255, 128]
    assert np.allclose(rows[0]["u"], [0, 1 / 255, 1.0, 128 / 255])
    assert rows[1]["i"] == [7]


def test_uniform_source_ignores_partitioning(spark):
    from shardfit.sources.synthetic import labelled_source

    a = sorted(tuple(r) for r in labelled_source(spark, 500, partitions=1).collect())
    b = sorted(tuple(r) for r in labelled_source(spark, 500, partitions=7).collect())
    assert a == b
    assert all(0.0 <= r[1] < 1.0 and abs(r[2] - (0.68 * r[1] + 1.2)) < 1e-12 for r in a)
