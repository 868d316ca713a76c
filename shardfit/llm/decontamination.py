"""Finding benchmark passages in training documents with spaced seeds.

Texts become words: lower-cased runs of letters and digits.  A seed looks at
four words through a fixed mask that ignores some between them, so it also
matches where ignored words were replaced.  Seeds of all benchmark positions are
joined with those of all document positions.  Around each hit the two texts are
laid side by side and compared word by word.  A document holds an item if, in
some stretch of ``STRETCH`` words of the item (or the whole of a shorter one), at
least ``share`` of the words agree.

An item of under ``LEAST`` words is one seed as a whole, and must stand in the
document word for word.

The masks are chosen together: wherever the replaced words stand, a stretch of
which 70 % agree has a seed in common with the document.  So no copy is missed
for a ``share`` of 0.7 or more; with a smaller one some may be.

The benchmark's seeds are broadcast if there are at most ``BROADCAST_ROWS`` of
them, and so are the hits; larger ones are joined by a shuffle.

Null and empty texts match nothing, nor do texts without letters and digits.
Repeated rows with equal ids give one result, rows with a null id none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.llm.tables import saved

MASKS = ("1111", "11011", "110101", "11100001")
LEAST = 8
STRETCH = 20
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """A 64-bit hash for each word."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _seeds(rows: DataFrame, place: str, short: list[int], items: bool = False) -> DataFrame:
    """One row per position and mask that fits there: the place and the hash of the words seen.

    ``short`` lists the lengths of items that are one seed as a whole.
    """
    size = F.size("words")
    last = size - min([*map(len, MASKS), *short])
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    placed = rows.select("*", F.explode(at).alias(place))
    masks = [(mask, size >= LEAST) for mask in MASKS] + [("1" * n, size == n) for n in short]
    seen = [
        F.when(
            (F.col(place) + len(mask) <= size) & (meant if items else F.lit(True)),
            F.xxhash64(F.lit(number), *[F.get("words", F.col(place) + k) for k, bit in enumerate(mask) if bit == "1"]),
        )
        for number, (mask, meant) in enumerate(masks)
    ]
    return placed.select("*", F.explode(F.array(*seen)).alias("seed")).where("seed is not null")


def _best_stretch(ours: Column, item: Column, shift: Column) -> tuple[Column, Column]:
    """Most agreeing words in a stretch of the item, and the stretch's length."""
    agree = F.transform(item, lambda w, k: F.coalesce(F.get(ours, k + shift) == w, F.lit(False)).cast("int"))
    width = F.least(F.size(item), F.lit(STRETCH))

    def most(agree: Column) -> Column:
        def move(state: Column, k: Column) -> Column:
            now = state["now"] + F.get(agree, k) - F.coalesce(F.get(agree, k - width), F.lit(0))
            return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

        start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
        return F.aggregate(F.sequence(F.lit(0), F.size(agree) - 1), start, move, lambda state: state["most"])

    # as the element of an array the comparison is made once, not again for every word
    return F.get(F.transform(F.array(agree), most), F.lit(0)), width


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text", share: float = 0.7) -> DataFrame:
    """Pairs of documents and benchmark items that they hold.

    Returns ``key``, ``item``, ``agreeing`` and ``compared`` words of the best
    stretch, one row per pair.
    """
    items = benchmark.select(F.col(item).alias("_item"), _words(F.col(item_text)).alias("words")).where(F.size("words") > 0).distinct()
    length = F.size("words")
    short = sorted(r[0] for r in items.where(length < LEAST).select(length).distinct().collect())
    seeds = _seeds(items, "_at", short, items=True).select("seed", "_item", "_at")
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    ours = docs.select(F.col(key).alias("_doc"), _words(F.col(text)).alias("words")).where("_doc is not null")
    shift = (F.col("_place") - F.col("_at")).alias("_shift")
    # only ids, seeds and places go through the join, so its rows stay small
    hits = saved(_seeds(ours, "_place", short).select("_doc", "_place", "seed").join(seeds, "seed").select("_doc", "_item", shift).distinct(), "leak-hits")
    if hits.count() <= BROADCAST_ROWS:
        hits = F.broadcast(hits)
    # only documents with a hit are cut into words again
    again = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).join(hits, "_doc").withColumn("words", _words(F.col("_text")))
    beside = again.join(items.withColumnRenamed("words", "_item_words"), "_item")
    agreeing, compared = _best_stretch(F.col("words"), F.col("_item_words"), F.col("_shift"))
    found = beside.select("_doc", "_item", agreeing.alias("agreeing"), compared.alias("compared"))
    return (
        found.where(F.col("agreeing") >= F.when(F.col("compared") < LEAST, F.col("compared")).otherwise(share * F.col("compared")))
        .groupBy(F.col("_doc").alias(key), F.col("_item").alias(item))
        .agg(F.max("agreeing").alias("agreeing"), F.max("compared").alias("compared"))
    )
