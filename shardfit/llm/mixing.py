"""Mixing sources to target weights, in words.

Every document has a fixed place between 0 and 2^60, a hash of its key and
text.  A source whose target is ``n`` whole passes and a rest takes each document
``n`` times, and once more those placed below a threshold.  The threshold is found
without sorting: words are summed up by source and range of places, the range in
which the rest runs out is cut up again, and so on until it holds one document.
That one is taken if this brings the source nearer to its target.  A larger
rest has a higher threshold, so it takes all that a smaller one does.

A null text has no words.  Documents without a source form a source of their own.
Rows that are equal in key and text share a place and are taken together.  A
source without words has the target 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.llm.tables import saved, with_group_values

WORD = r"[^\x20\x09-\x0D]+"
_BITS, _LEVELS = 12, 5


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``source``, number of words as ``size``, and the document's ``place``."""
    place = F.shiftrightunsigned(F.xxhash64(key, text), 64 - _BITS * _LEVELS)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return saved(docs.select(F.col(key), F.col(source).alias("source"), size.alias("size"), place.alias("place")), "measured")


def source_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source").agg(F.sum("size").alias("source_size"))


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by ``weight``, at most ``most`` times a source's size.

    What a source cannot take is dealt to the others by weight, again and again
    until no target is too high.
    """
    if not 0 <= share <= most:
        raise ValueError("the share of all words must lie between 0 and the limit of a single source")
    sources = saved(sources, "sources")
    limit, words = F.col("source_size") * F.lit(float(most)), F.coalesce(F.sum("source_size"), F.lit(0))
    total, unit, before = share * sources.agg(words).first()[0], 0.0, None
    while unit != before:
        before, is_full = unit, limit <= F.col("weight") * F.lit(unit)
        taken, weight = sources.agg(F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", limit)
        unit = max(unit, (total - (taken or 0.0)) / weight)
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(unit)))


def _thresholds(rows: DataFrame, rests: DataFrame) -> DataFrame:
    """For each source with a ``rest``, the place below which documents add up to it."""
    state, same = rests, lambda a, b: a["source"].eqNullSafe(b["source"])
    for level in range(_LEVELS):
        shift = _BITS * (_LEVELS - 1 - level)
        inside = rows
        if level:
            # a large source is spread by its ranges, of which only one goes on
            inside = rows.join(state, same(rows, state) & (F.shiftright(rows["place"], shift + _BITS) == state["range"]), "left_semi")
        sums = inside.groupBy("source", F.shiftright("place", shift).alias("range")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        below = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
        sums = sums.withColumn("below", below)  # at most 4,096 ranges of a source
        last = sums.join(state.select("source", "rest"), same(sums, state)).where(F.col("below") < F.col("rest"))
        last = last.groupBy(sums["source"]).agg(F.max(F.struct("range", "below", "words", "docs", "rest")).alias("s"))
        state = saved(last.select("source", "s.range", "s.words", "s.docs", (F.col("s.rest") - F.col("s.below")).alias("rest")), "ranges")
        if (state.agg(F.max("docs")).first()[0] or 0) <= 1:
            break
    end = F.col("range") + (2 * F.col("rest") >= F.col("words")).cast("long")
    return state.select("source", F.shiftleft(end, shift).alias("threshold"))


def take(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words that the mix takes of each document."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = saved(targets.select("source", "source_size", "target", passes.cast("long").alias("passes")), "targets")
    rests = plan.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest")).where("rest > 0")
    found = _thresholds(rows, rests)
    plan = plan.join(found, plan["source"].eqNullSafe(found["source"]), "left").drop(found["source"])
    again = (F.col("place") < F.coalesce("threshold", F.lit(0))).cast("long")
    joined = with_group_values(rows, plan, "source").withColumn("taken", F.col("size") * (F.col("passes") + again))
    return joined.drop("place", "passes", "threshold")
