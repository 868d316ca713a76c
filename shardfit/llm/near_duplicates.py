"""Near duplicates by word shingles: an exact Jaccard join with adaptive prefixes.

A document's set holds the hashes of all its runs of ``WIDTH`` words (a shorter
text is one run).  Documents link when the Jaccard similarity of their sets is
at least ``percent`` / 100.

1. All sets are counted into a table of ``2 ** FREQUENCY_BITS`` cells.  It orders
   shingles from rare to common and has one size for any corpus.
2. In that order, two similar sets share a shingle in their first
   ``n - need + 1`` (the prefix), where ``need`` is the smallest possible overlap.
   Short sets meet by these shingles.  Single shingles of a large corpus stand in many
   unrelated texts, so sets of ``LONG`` shingles or more are cut into parts by ranges of
   the hash, more parts than two similar sets differ in shingles.  These share a part as a
   whole, also among the parts of each that hold the most rare shingles.
3. Documents that share such a shingle or part and lie in one chain of sizes, each at
   least ``percent`` % of the next, fall into one cluster.  So every similar pair
   lies in a cluster, and no pairs are written out.  Documents with a common
   one are dealt over ``DEALS`` tasks; these build chains of their own, which then
   join where their sizes meet.
4. Each distinct set of a cluster goes to one task, or to a few for a large
   cluster, cut into blocks.  There pairs with enough shared prefix shingles are
   compared in full.  A document whose prefix holds common shingles would meet many
   candidates; it gets a prefix that is up to ``MOST_MATCHES - 1`` longer, and its
   candidates must share as many shingles more.  Only links that join two parts are returned.

Equal sets count as one throughout, so thousands of copies cost no more than
two.  A null or empty text, or one without words, has an empty set and links
with nothing; its component is its own id.  Different texts with the same id are
grouped each by its own words; the id does not link them.  A row with a null id
links no others, and takes the component of an equal set if there is one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.llm.graph import components
from shardfit.llm.tables import saved
from shardfit.llm.text import Words, mix, text_slices, windows

FREQUENCY_BITS = 22
MOST_MATCHES = 4
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 1_000
BROADCAST_IDS = 2_000_000
SLICE_BYTES = 2 << 20
"""Bytes of text that a task has in work at a time; their shingles and keys take some twenty times as much."""
COMMON = 10_000
"""A prefix shingle, or a part whose shingles are all, of more documents than this is dealt over several tasks."""
DEALS = 64
LONG = 40
"""Sets of this size or more are found by parts instead of single shingles."""
_CHUNKS = 8
_DENSE = 40  # shingles in more sets of a block than this are counted by matrix products


BITS = 52
"""Bits of a shingle's hash."""


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of few enough texts to number them in the bits that a hash leaves free."""
    most = (1 << (64 - BITS)) - 1
    for part in text_slices(batch, "text", SLICE_BYTES):
        for start in range(0, part.num_rows, most):
            yield part.slice(start, most)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted in each, and each text's offset."""
    words = Words(texts)
    text, hashes = words.text, words.hashes()
    runs = windows(hashes, width)
    inside = text[: len(runs)] == text[len(text) - len(runs) :]
    runs, owner = runs[inside], text[: len(runs)][inside]
    for size in range(1, width):  # a shorter sequence is one shingle
        short = np.flatnonzero(words.counts == size)
        if len(short):
            runs = np.append(runs, windows(hashes, size)[words.first[short]] ^ np.uint64(size))
            owner = np.append(owner, short)
    # text and hash share one number, so that one plain sort puts both in order
    keys = np.sort(owner.astype(np.uint64) << np.uint64(BITS) | runs >> np.uint64(64 - BITS))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    borders = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS)
    return keys & np.uint64((1 << BITS) - 1), np.searchsorted(keys, borders)


def _fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """128 bits for each set, equal for equal sets; zero for empty ones."""
    out, full = np.zeros((len(offsets) - 1, 2), np.uint64), np.diff(offsets) > 0
    if full.any():
        for k, salt in enumerate((0x1B873593, 0xCC9E2D51)):
            out[full, k] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), offsets[:-1][full])
    return out


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(BITS - FREQUENCY_BITS)).astype(np.int64)


def frequencies(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How many sets hold a shingle of each cell, over all documents."""
    size = (1 << FREQUENCY_BITS) // _CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for batch in batches:
            for part in _slices(batch):
                cells = _cells(shingle_sets(part["text"], width)[0])
                total += np.bincount(cells, minlength=len(total)).astype(np.uint32)
        for chunk in range(_CHUNKS):
            cells = total[chunk * size : (chunk + 1) * size]
            if cells.any():
                packed = pa.compress(cells.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([packed], pa.binary())], ["chunk", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["cells"]):
                cells = np.frombuffer(pa.decompress(packed.as_py(), size * 4, "zstd", asbytes=True), np.uint32)
                if chunk in sums:
                    sums[chunk] += cells
                else:
                    sums[chunk] = cells.copy()
        for chunk, cells in sums.items():
            packed = pa.compress(cells.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([packed], pa.binary())], ["chunk", "cells"])

    schema = "chunk int, cells binary"
    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, schema)
    # sums have the size of one part each, however many parts there are
    total = np.zeros(1 << FREQUENCY_BITS, np.uint32)
    for row in parts.repartition(_CHUNKS, "chunk").mapInArrow(add, schema).collect():
        cells = np.frombuffer(pa.decompress(bytes(row["cells"]), size * 4, "zstd", asbytes=True), np.uint32)
        total[row["chunk"] * size : (row["chunk"] + 1) * size] = cells
    return total


def _ordered(shingles: np.ndarray, offsets: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each set from rare to common, the prefix lengths and the matches that they ask for."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    seen = counts[_cells(shingles)].astype(np.int64)
    # by document, then by frequency in steps of an eighth of a doubling, then by hash
    level = np.minimum(8 * np.log2(1.0 + seen), 255).astype(np.uint64)
    low = np.uint64(BITS - 8)
    order = np.argsort(owner.astype(np.uint64) << np.uint64(BITS) | level << low | shingles >> np.uint64(8))
    need = -(-percent * sizes // 100)
    plain = np.where(sizes > 0, sizes - need + 1, 0)
    rank = np.arange(len(owner)) - offsets[owner]
    # estimated candidates: how often prefix shingles occur beyond the usual load of a cell
    extra = np.maximum(seen[order] - 2 * int(counts.mean()) - 1, 0) * (rank < plain[owner])
    cost = np.bincount(owner, weights=extra, minlength=len(sizes))
    matches = 1 + np.minimum(np.log10(1 + cost / 10).astype(np.int64), MOST_MATCHES - 1)
    return shingles[order], plain, np.minimum(matches, np.maximum(need, 1))


def _borders(percent: int, most: int) -> np.ndarray:
    """Smallest sizes of the classes of long sets; similar sets lie in one class or in neighbouring ones."""
    factor, borders = max(2, -(-100 // percent)), [LONG]
    while borders[-1] <= most:
        borders.append(borders[-1] * factor)
    return np.array(borders)


def _part_keys(shingles: np.ndarray, offsets: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of long sets, with the set of each: two similar ones have at least one key in common.

    The range of hashes is cut into equal parts, more of them than two similar sets
    differ in shingles.  So some parts hold the same in both.  Each set gives the keys of
    as many parts as it may differ in, and one more, starting with those that hold the
    most rare shingles.  The number of parts depends on the size class of the smaller set, so
    a set that may be the larger one of two classes has keys for both.
    """
    sizes = np.diff(offsets)
    borders = _borders(percent, int(sizes.max(initial=LONG)))
    own = np.searchsorted(borders, sizes, side="right") - 1
    rare = 2 * int(counts.mean()) + 8
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for down in (0, 1):
        kind = own - down
        below = borders[np.maximum(kind, 0) + 1] - 1  # the largest size in the class of the smaller set
        chosen = np.flatnonzero((kind >= 0) & ((down == 0) | (percent * sizes <= 100 * below)))
        if not len(chosen):
            continue
        n, below, kind = sizes[chosen], below[chosen], kind[chosen]
        differ = (100 - percent) * n // percent if down == 0 else (100 - percent) * (n + below) // (100 + percent)
        most = (100 - percent) * below // percent
        parts = most + 1 + -(-most // 3)
        # hashes are in order in each set, so those of a part stand together
        at = np.repeat(offsets[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
        inside, owner = shingles[at], np.repeat(np.arange(len(chosen)), n)
        part = (inside >> np.uint64(BITS - 32)) * parts[owner].astype(np.uint64) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
        seen, part, owner = counts[_cells(inside)], part[starts], owner[starts]
        salt = mix(part << np.uint64(8) | kind[owner].astype(np.uint64))
        key = mix(np.add.reduceat(mix(inside), starts) ^ salt) >> np.uint64(64 - BITS)
        score = np.minimum(np.add.reduceat((seen <= rare).astype(np.int64), starts), 15)
        key |= (np.minimum.reduceat(seen, starts) > COMMON).astype(np.uint64) << np.uint64(BITS)
        order = np.lexsort((key, -score, owner))
        filled = np.bincount(owner, minlength=len(chosen))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
        kept = order[rank <= differ[owner[order]]]
        keys.append(key[kept])
        owners.append(chosen[owner[kept]])
        # parts without shingles come last, and are hardly ever needed
        for k in np.flatnonzero(filled <= differ):
            empty = np.setdiff1d(np.arange(parts[k]), part[owner == k].astype(np.int64))[: differ[k] + 1 - filled[k]]
            keys.append(mix(mix(empty.astype(np.uint64) << np.uint64(8) | np.uint64(kind[k]))) >> np.uint64(64 - BITS))
            owners.append(np.full(len(empty), chosen[k]))
    return np.concatenate(keys), np.concatenate(owners)


def _prints(docs: DataFrame, key: str, text: str, width: int, percent: int, shared) -> DataFrame:
    """Per document: set size, 128-bit fingerprint, and its prefix: the keys by which similar sets meet.

    They are single shingles of a short set, or else hashes of the parts of a long one.
    Keys made of common shingles only have the bit above their hash set.
    """
    schema, common = "doc bigint, size bigint, print binary, prefix array<bigint>", COMMON

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(shared.value, np.uint32)
        for batch in batches:
            for part in _slices(batch):
                shingles, offsets = shingle_sets(part["text"], width)
                sizes = np.diff(offsets)
                sums = _fingerprints(shingles, offsets)
                prints = [row.tobytes() if n else None for row, n in zip(sums, sizes)]
                # one copy of each set in this slice is enough to find its partners
                _, first = np.unique(sums, axis=0, return_index=True)
                once = np.isin(np.arange(len(sizes)), first)
                ordered, plain, _ = _ordered(shingles, offsets, counts, percent)
                # a short set may be similar to one that is long already
                plain = np.where(percent * sizes < 100 * LONG, plain, 0)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                early = np.arange(len(owner)) - offsets[owner] < plain[owner]
                prefix, keys, owners = ordered[early], *_part_keys(shingles, offsets, counts, percent)
                prefix = prefix | (counts[_cells(prefix)] > common).astype(np.uint64) << np.uint64(BITS)
                keys, owners = np.append(prefix, keys), np.append(owner[early], owners)
                order = np.argsort(owners, kind="stable")
                order = order[once[owners[order]]]
                ends = np.cumsum(np.bincount(owners[order], minlength=len(sizes)))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(keys[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists], ["doc", "size", "print", "prefix"]
                )

    return docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text")).mapInArrow(run, schema)


def _clusters(prints: DataFrame, percent: int) -> DataFrame:
    """Nodes (64-bit forms of fingerprints) that may have a partner, with their cluster."""
    node = F.xxhash64("print")
    posts = prints.select(F.explode("prefix").alias("shingle"), "size", node.alias("node"))
    common = F.col("shingle") >= 1 << BITS
    # the number of the deal stands above the other bits
    dealt = F.col("shingle").bitwiseOR(F.shiftleft(F.pmod("node", F.lit(DEALS)), BITS + 1))
    posts = posts.withColumn("shingle", F.when(common, dealt).otherwise(F.col("shingle")))
    order = Window.partitionBy("shingle").orderBy("size", "node")
    gap = F.coalesce(100 * F.lag("size").over(order) < percent * F.col("size"), F.lit(True))
    first = posts.withColumn("first", F.when(gap, F.col("node")))
    hubs = first.withColumn("hub", F.last("first", ignorenulls=True).over(order))
    # a common shingle has few chains in each deal, as each is longer than the one before
    chains = hubs.where(common).groupBy("shingle", "hub").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    chains = chains.withColumn("shingle", F.col("shingle").bitwiseAND((2 << BITS) - 1))
    before = Window.partitionBy("shingle").orderBy("low", "hub").rowsBetween(Window.unboundedPreceding, -1)
    met = chains.withColumn("last", F.max(F.struct("high", "hub")).over(before)).where(100 * F.col("last.high") >= percent * F.col("low"))
    links = hubs.where("node <> hub").select("hub", "node").unionByName(met.select(F.col("last.hub").alias("node"), "hub"))
    return components(links.distinct(), "hub", "node")


def _overlaps(sets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Matrix of how many of the shingles each two of ``n`` sets share."""
    out = np.zeros((n, n), np.float32)
    order = np.argsort(sets, kind="stable")
    sets, owner = sets[order], owner[order]
    starts = np.flatnonzero(np.append(True, sets[1:] != sets[:-1]))
    counts = np.diff(np.append(starts, len(sets)))
    for count in np.unique(counts[(counts > 1) & (counts <= _DENSE)]):
        members = owner[starts[counts == count][:, None] + np.arange(count)]
        left, right = np.triu_indices(count, 1)
        pairs = (members[:, left] * n + members[:, right]).ravel()
        np.add.at(out.reshape(-1), pairs, np.float32(1))
    out += out.T
    wide = np.flatnonzero(counts > _DENSE)
    for part in np.array_split(wide, -(-len(wide) // 2048)) if len(wide) else []:
        grid = np.zeros((n, len(part)), np.float32)
        for column, k in enumerate(part):
            grid[owner[starts[k] : starts[k] + counts[k]], column] = 1
        out += grid @ grid.T
    return out


def _links(docs: np.ndarray, sets: list[np.ndarray], prefixes: np.ndarray, matches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of a block into as few parts as possible."""
    n, sizes = len(docs), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    flat = np.concatenate(sets)
    early = rank < (prefixes + matches - 1)[owner]
    asked = np.minimum(matches[:, None], matches[None, :])
    candidate = _overlaps(flat[early], owner[early], n) >= asked
    np.fill_diagonal(candidate, False)
    some = np.flatnonzero(candidate.any(axis=1))
    if not len(some):
        return []
    place = np.full(n, -1)
    place[some] = np.arange(len(some))
    chosen = place[owner] >= 0
    shared = _overlaps(flat[chosen], place[owner[chosen]], len(some)).astype(np.int64)
    union = sizes[some][:, None] + sizes[some][None, :] - shared
    linked = candidate[np.ix_(some, some)] & (100 * shared >= percent * union)
    out, left = [], np.ones(len(some), bool)
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        for at in reached:
            more = np.flatnonzero(linked[at] & left)
            left[more] = False
            reached.extend(more.tolist())
            out.extend((int(docs[some[at]]), int(docs[some[k]])) for k in more)
    return out


def join(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Find near duplicates among all documents.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that can
    be reached by links, one row per row of ``docs``.  Keys must be whole numbers.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequencies(docs, text, width).tobytes())
    prints = saved(_prints(docs, key, text, width, percent, shared), "near-prints")
    clusters = _clusters(prints.where("print is not null"), percent)

    # one document stands for all with an equal set
    sets = prints.where("print is not null and doc is not null").groupBy("print").agg(F.min("doc").alias("doc"), F.max("size").alias("size"))
    sets = saved(sets.withColumn("node", F.xxhash64("print")), "near-sets")
    members = sets.join(clusters, "node").select("doc", "print", "size", F.col("component").alias("cluster"))
    sums = members.groupBy("cluster").agg(F.sum("size").alias("_sum"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.greatest(F.ceil(F.col("_sum") / BLOCK_SHINGLES), F.ceil(F.col("_n") / BLOCK_SETS)).cast("int")
    members = saved(members.join(sums.select("cluster", blocks.alias("blocks")), "cluster").drop("size"), "near-members")
    if members.count() <= BROADCAST_IDS:
        members = F.broadcast(members)
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text")).join(members, "doc")
    links = saved(_compared(texts, width, percent, shared), "near-links")

    found = components(links)
    named = sets.join(found.withColumnRenamed("node", "doc"), "doc", "left").select("print", F.coalesce("component", "doc").alias("component"))
    out = prints.select("doc", "size", "print").join(named, "print", "left")
    return out.select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def _compared(texts: DataFrame, width: int, percent: int, shared) -> DataFrame:
    """Links ``a``, ``b`` within clusters; ``texts`` has doc, text, print, cluster and blocks."""
    # every pair of blocks of a cluster meets in one group
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != own) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda k: F.struct(F.least(k, own).alias("x"), F.greatest(k, own).alias("y")))
    spread = texts.withColumn("pair", F.explode(pairs)).select("cluster", "pair.x", "pair.y", "doc", "print", "text")
    # texts are shuffled, as they take less room than their shingles
    grouped = spread.repartition("cluster", "x", "y").sortWithinPartitions("cluster", "x", "y", "doc")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(shared.value, np.uint32)
        rows: dict[bytes, tuple] = {}
        group = None

        def links() -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                ids, sets, prefixes, matches = zip(*rows.values())
                found = _links(np.array(ids), list(sets), np.array(prefixes), np.array(matches), percent)
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for part in _slices(batch):
                shingles, offsets = shingle_sets(part["text"], width)
                prints = _fingerprints(shingles, offsets)
                ordered, prefixes, matches = _ordered(shingles, offsets, counts, percent)
                for k, (*place, doc, own) in enumerate(zip(*(column.to_pylist() for column in part.columns[:5]))):
                    if place != group:
                        yield links()
                        rows, group = {}, place
                    if prints[k].tobytes() == own:  # an id may have other texts too
                        rows[own] = (doc, ordered[offsets[k] : offsets[k + 1]], prefixes[k], matches[k])
        yield links()

    return grouped.mapInArrow(compare, "a bigint, b bigint")
