"""Reading source tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.session import new_run_dir
from shardfit.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it.

    Later steps then start from files that every executor sees, so work done
    before this point is never repeated, also not after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_is(key: str, divisor: int, remainder: int) -> Column:
    """Whether the CRC-32 of the key as text leaves the remainder; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor == remainder


def agreed_labels(labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """One 0/1 label per key; keys whose rows disagree or lack a value go."""
    low, high = F.min(label), F.max(label)
    return (
        labels.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(low.cast("int").alias("label"), high.cast("int").alias("_high"))
        .where("label = _high and label in (0, 1)")
        .drop("_high")
    )


def clear_names(taken: Iterable[str], *wanted: str) -> list[str]:
    """Each wanted column name, with underscores added until it is not taken."""
    taken, out = {c.lower() for c in taken}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


BROADCAST_IDS = 2_000_000
"""Lists of ids up to this length are broadcast; longer ones are joined by a shuffle."""


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose key is not among ``ids``; rows with a null key stay."""
    gone = saved(ids.select(key).distinct(), "removed-ids")
    if gone.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, key, "left_anti")


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, copies: int = 64) -> DataFrame:
    """Add the columns of ``groups``, which has one row per ``key``, to the rows; null keys match each other.

    Each group's row is copied, and the rows are dealt over the copies, so that a
    group with a large share of all rows does not end up in one task.
    """
    groups = saved(groups.withColumnRenamed(key, "_key"), "groups")
    groups = groups.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    rows = rows.withColumn("_deal", (F.monotonically_increasing_id() % copies).cast("int"))
    same = rows[key].eqNullSafe(groups["_key"]) & (rows["_deal"] == groups["_copy"])
    return rows.join(groups, same).drop("_key", "_copy", "_deal")
