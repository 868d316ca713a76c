"""Dense global row positions without funnelling rows into one partition.

``row_number() OVER (ORDER BY k)`` moves every row to a single task.  Here the
rows are range-partitioned on the ordering columns and sorted inside each
partition; every row learns its index inside its partition, the partition
sizes (one number per partition) are summed into offsets, and the offsets are
broadcast back.  The work is one range shuffle plus a tiny aggregate.

The numbered rows are written with a reliable ``checkpoint()`` before they
are counted: range bounds are sampled from rows that arrive in shuffle order,
so two evaluations of the same plan could cut the ranges differently.  The
checkpoint pins one cut for both the counting and the numbering, and a lost
executor re-reads it instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    pos: str = "pos",
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``pos``, the 0-based rank of each row under ``order_by``.

    With ``total`` set, also add that column holding the number of rows, taken
    from the same per-partition sizes (no extra pass over the data).

    Ties between rows equal in every ordering column are broken arbitrarily,
    so order by a unique key (or accept that equal rows are interchangeable).
    The result does not depend on the input's physical partitioning.
    """
    spark = df.sparkSession
    k = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # a per-row tie-breaker lets rows equal in every key spread over several
    # ranges, so a heavily repeated key does not land in a single task
    df = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = keys + [F.col("_tie")]
    ordered = df.repartitionByRange(k, *keys).sortWithinPartitions(*keys)
    rid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_rid", rid).select(
        "*",
        F.shiftright("_rid", _LOCAL_BITS).cast("int").alias("_part"),
        F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offset_cols = [F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off")]
    if total:
        offset_cols.append(F.sum("_size").over(everything).cast("bigint").alias(total))
    offsets = sizes.select("_part", *offset_cols)
    # one row per range partition: the broadcast is bounded by ``k``
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(pos, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_rid", "_part", "_local", "_off", "_tie")
    )
