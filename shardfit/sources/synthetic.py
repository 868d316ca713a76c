"""Generated regression rows, made on the executors.

``uniform_source`` gives ``n`` rows with ``x`` uniform in [0, 1) from a hash of
(seed, id): the values do not depend on the partition count, and no array is
built on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions import affine, hash_uniform


def uniform_source(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Rows ``id, x`` with ``x = md5-uniform('seed:id')``."""
    num = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.range(0, int(n), 1, num).select(
        F.col("id"), hash_uniform(F.lit(seed), F.col("id")).alias("x")
    )


def labelled_source(spark: SparkSession, n: int, slope: float = 0.68, intercept: float = 1.2,
                    seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``uniform_source`` with the noiseless target ``y = slope·x + intercept``."""
    return uniform_source(spark, n, seed, partitions).withColumn("y", affine("x", slope, intercept))


CHUNK = 1 << 17


def run_examples(runs: DataFrame, slope: float = 0.68, intercept: float = 1.2) -> DataFrame:
    """The rows that runs train on, as many as their settings ask for: ``run_id, step, x, y``.

    ``runs`` has ``run_id``, ``batch_size`` and ``train_steps``.  Row ``k`` of a run has
    ``x = md5-uniform('run_id:k')`` and belongs to step ``k div batch_size + 1``.  Rows
    come into being in the tasks, in chunks that are dealt over all of them, so that
    one long run does not keep one task busy.
    """
    spark = runs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    sizes = runs.select("run_id", "batch_size", (F.col("batch_size") * F.col("train_steps").cast("bigint")).alias("total"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(CHUNK).cast("bigint")))
    chunks = sizes.select("*", starts.alias("start")).repartition(tasks)
    k = F.explode(F.sequence("start", F.least(F.col("start") + CHUNK, "total") - 1))
    rows = chunks.select("run_id", "batch_size", k.alias("k"))
    return rows.select(
        "run_id", (F.expr("k div batch_size") + 1).alias("step"), hash_uniform("run_id", "k").alias("x"),
    ).withColumn("y", affine("x", slope, intercept))
