"""Hard negatives: rows of another label that are nearly as similar to an anchor as its own kind.

Similarity is the inner product of whole-number vectors.  An anchor's positives are
its most similar rows of the same label.  For each of them the most similar rows of
other labels are returned whose score lies in a band below the positive's.

Most rows are ruled out from summaries.  A vector is cut into segments, and each
segment's mean and deviation (the length of what remains without the mean) are
stored.  Over a segment of ``n`` components, the inner product of two vectors is
``n`` times the product of the means, give or take the product of the deviations.
Anchors and rows that cannot reach a useful score with one segment are dropped, then
with four, then with sixteen; the rest is scored exactly.

Anchors are handled in blocks of a bounded size that are sent to all tasks; each task
goes through its own rows and returns the best few per anchor.

Rows with a null id or label take no part.  Of several rows with one id, the one with
the smallest label and vector counts.  Higher scores come first, then smaller ids.
Shorter vectors are filled up with zeros.  Anchors without a positive or without a
negative in the band return nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.llm.tables import saved
from shardfit.llm.vectors import matrix, products
from shardfit.session import new_run_dir

SEGMENTS = 16
BLOCK_BYTES = 1 << 25
"""Vectors of anchors that are sent to all tasks at once."""
_ROWS, _ANCHORS = 1 << 10, 1 << 11
_LOWEST = np.iinfo(np.int64).min


class Summary:
    """Vectors with the means and deviations of one, four and sixteen segments."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, width: int):
        if isinstance(batch, pa.Table):
            batch = batch.combine_chunks().to_batches()[0]
        self.id, self.label = batch["id"].to_numpy(), batch["label"].to_numpy()
        self.ints = matrix(batch["ints"], width).astype(np.int64)
        means, deviations = (matrix(batch[c], SEGMENTS).astype(np.float64) for c in ("means", "deviations"))
        length, self.levels = width // SEGMENTS, []
        while True:
            self.levels.insert(0, (length, means, deviations))
            if means.shape[1] == 1:
                break
            # four segments become one
            fine, spread = means.reshape(len(means), -1, 4), deviations.reshape(len(means), -1, 4)
            means = fine.mean(axis=2)
            deviations = np.sqrt((spread**2).sum(axis=2) + length * ((fine - means[:, :, None]) ** 2).sum(axis=2))
            length *= 4
        length, means, deviations = self.levels[0]
        self.norm = float(np.sqrt(length * means**2 + deviations**2).max(initial=0))


def summarised(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Store ``id``, ``label`` and ``ints`` with the ``means`` and ``deviations`` of their segments.

    Also returns the width of all vectors, a multiple of ``SEGMENTS``.
    """
    known = vectors.where("id is not null and label is not null")
    width = -(-(known.agg(F.max(F.size("ints"))).first()[0] or 1) // SEGMENTS) * SEGMENTS
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one = known.repartition(tasks, "id").groupBy("id").agg(F.min(F.struct("label", "ints")).alias("row"))
    rows = one.select(F.col("id").cast("long").alias("id"), F.col("row.label").cast("long").alias("label"), "row.ints")
    schema = "id bigint, label bigint, ints array<int>, means array<float>, deviations array<float>"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["ints"], width).astype(np.float64).reshape(batch.num_rows, SEGMENTS, -1)
            means = x.mean(axis=2)
            deviations = np.sqrt(((x - means[:, :, None]) ** 2).sum(axis=2))
            lists = [pa.array(list(v.astype(np.float32)), pa.list_(pa.float32())) for v in (means, deviations)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "means", "deviations"])

    return saved(rows.mapInArrow(summarise, schema), "summaries"), width


def scores(a: Summary, b: Summary, left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs whose score lies between the limits: position in ``a``, position in ``b`` and score.

    ``left`` and ``right`` name the rows to look at, ``low`` and ``high`` have a limit per row of ``a``.
    """
    slack = 1 + 1e-5 * a.norm * b.norm  # stored summaries are rounded
    for (length, means, deviations), (_, others, spreads) in zip(a.levels, b.levels):
        middle = length * means[left] @ others[right].T
        spread = deviations[left] @ spreads[right].T + slack
        possible = (middle + spread >= low[left, None]) & (middle - spread <= high[left, None])
        left, right = left[possible.any(axis=1)], right[possible.any(axis=0)]
    exact = products(a.ints[left], b.ints[right])
    i, j = np.nonzero((exact >= low[left, None]) & (exact <= high[left, None]))
    return left[i], right[j], exact[i, j]


class Best:
    """The first ``size`` rows of each of several lists: higher scores first, then smaller ids."""

    def __init__(self, lists: int, size: int):
        self.size, self.last = size, np.full(lists, _LOWEST)  # scores below ``last`` come too late
        self.list = self.id = self.score = np.zeros(0, np.int64)

    def add(self, lists: np.ndarray, ids: np.ndarray, found: np.ndarray) -> None:
        lists, ids, found = (np.concatenate(x) for x in ((self.list, lists), (self.id, ids), (self.score, found)))
        order = np.lexsort((ids, -found, lists))
        lists, ids, found = lists[order], ids[order], found[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        keep = rank < self.size
        self.list, self.id, self.score = lists[keep], ids[keep], found[keep]
        full = rank == self.size - 1
        self.last[lists[full]] = found[full]


def _tiles(batches: Iterator[pa.RecordBatch], width: int, anchors: int) -> Iterator[tuple[Summary, np.ndarray]]:
    """Bounded pieces of the rows, each with bounded ranges of anchors."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            rows = Summary(batch.slice(at, _ROWS), width)
            for start in range(0, anchors, _ANCHORS):
                yield rows, np.arange(start, min(anchors, start + _ANCHORS))


def _first(found: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Number the first ``size`` rows per key; each task has sent at most that many."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _positives(rows: DataFrame, width: int, anchors: Broadcast, size: int) -> DataFrame:
    """The ``size`` best rows of an anchor's own label: ``anchor``, ``id``, ``score`` and ``rank``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Summary(anchors.value, width)
        best, high = Best(len(own.id), size), np.full(len(own.id), np.inf)
        for other, range_ in _tiles(batches, width, len(own.id)):
            for label in np.intersect1d(own.label[range_], other.label):
                left, right = range_[own.label[range_] == label], np.flatnonzero(other.label == label)
                i, j, score = scores(own, other, left, right, best.last, high)
                real = own.id[i] != other.id[j]
                best.add(i[real], other.id[j[real]], score[real])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own.id[best.list], best.id, best.score)], ["anchor", "id", "score"])

    found = rows.mapInArrow(search, "anchor bigint, id bigint, score bigint")
    return saved(_first(found, ["anchor"], size), "positives")


def _percent(share: int, score: np.ndarray, up: bool) -> np.ndarray:
    """``share`` per cent of the score, rounded up or down, without leaving 64 bits."""
    whole, rest = np.divmod(score, 100)
    return whole * share + (-(-rest * share // 100) if up else rest * share // 100)


def _negatives(rows: DataFrame, width: int, anchors: Broadcast, positives: Broadcast, size: int, band: tuple[int, int]) -> DataFrame:
    """The ``size`` best rows of other labels for each pair of anchor and positive."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pairs = Summary(anchors.value, width), positives.value
        anchor, positive, score, rank = (pairs[c].to_numpy() for c in ("anchor", "id", "score", "rank"))
        lows, highs = _percent(band[0], score, True), _percent(band[1], score, False)
        order = np.argsort(own.id)
        anchor = order[np.searchsorted(own.id, anchor, sorter=order)]
        # each anchor has one list per positive; -1 where it has fewer
        lists = np.full((len(own.id), int(rank.max(initial=0))), -1)
        lists[anchor, rank - 1] = np.arange(len(anchor))
        best, high = Best(len(anchor), size), np.full(len(own.id), _LOWEST)
        np.maximum.at(high, anchor, highs)
        for other, range_ in _tiles(batches, width, len(own.id)):
            wanted = np.maximum(lows, best.last)
            low = np.full(len(own.id), np.iinfo(np.int64).max)
            np.minimum.at(low, anchor, wanted)
            i, j, found = scores(own, other, range_[low[range_] <= high[range_]], np.arange(len(other.id)), low, high)
            differ = own.label[i] != other.label[j]
            i, j, found = i[differ], j[differ], found[differ]
            for one in lists.T:
                at = one[i]
                fits = (at >= 0) & (found >= wanted[at]) & (found <= highs[at])
                best.add(at[fits], other.id[j[fits]], found[fits])
        columns = own.id[anchor[best.list]], positive[best.list], score[best.list], best.id, best.score
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "positive", "positive_score", "id", "score"])

    found = rows.mapInArrow(search, "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint")
    return _first(found, ["anchor", "positive"], size)


def mine(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for the rows where ``is_anchor`` holds.

    ``vectors`` has ``id``, ``label`` (whole numbers) and ``ints``.  ``band`` gives the
    lowest and highest score of a negative in per cent of the positive's.
    """
    rows, width = summarised(vectors)
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() * 8 * width // BLOCK_BYTES)
    spark = rows.sparkSession
    context, path = spark.sparkContext, new_run_dir(spark, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not some.num_rows:
            continue
        shared = context.broadcast(some)
        near = context.broadcast(_positives(rows, width, shared, positives).toArrow())
        found = _negatives(rows, width, shared, near, negatives, band)
        found.select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.parquet(f"{path}/block={block}")
        shared.unpersist()
        near.unpersist()
    return spark.read.schema(schema).parquet(path).select(*[c.split()[0] for c in schema.split(", ")]) if blocks else spark.createDataFrame([], schema)
