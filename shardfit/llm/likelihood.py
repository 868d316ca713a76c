"""Probability of documents under a subword lattice.

A word, with the space before it, can be cut into pieces of an existing
vocabulary in many ways.  Each piece has a probability, and the word's is the
sum over all cuts, found by a forward recursion over the word's bytes in log
space.  Words of the training texts are arcs of their own from the first byte to
the last, weighed by their count less ``DISCOUNT``; what the discounts leave over
is shared out by the pieces.  A document's probability is the product over its
words and one end mark.

The vocabulary is taken as it is.  Its own scores order pieces by how early they
were merged; they give the first weights (one over the rank).  ``learn`` then
re-weighs the pieces a few times by how often each is used, over all cuts of
all distinct training words.  Single bytes are pieces too, so every text has a
probability above zero.

Words are lower-cased runs without white space.  Work is done per distinct
word, not per occurrence: ``word_counts`` sums up all words in Spark, and
``document_scores`` joins each document's words with the scored ones.  Words
that are frequent enough to be few (at most ``1 / SHARE``) are looked up from a
broadcast; the rest are joined by a shuffle.

A null or empty text consists of the end mark alone.  Repeated rows are scored
one by one.  With no training text all counts are zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.llm.pieces import SPACE, default_model
from shardfit.llm.tables import saved
from shardfit.llm.text import Words, raw_bytes, text_slices

SHARE = 1e-5
DISCOUNT = 0.5
_CHUNK = 1 << 17  # bytes of words whose lattices are filled side by side


def word_counts(docs: DataFrame, text: str, train: str) -> DataFrame:
    """Every distinct word with its number of occurrences in training texts and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part["text"])
                if not len(words):
                    continue
                known = words.array().dictionary_encode()
                which = known.indices.to_numpy()
                used = part["train"].to_numpy(zero_copy_only=False).astype(bool)[words.text]
                n = len(known.dictionary)
                columns = [known.dictionary.cast(pa.binary()), pa.array(np.bincount(which[used], minlength=n)), pa.array(np.bincount(which, minlength=n))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "total"])

    data = docs.select(F.col(text).alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"))
    counts = data.mapInArrow(count, "word binary, n bigint, total bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


class Lattice:
    """Pieces of a vocabulary as a tree over bytes; a space marks a word's start."""

    def __init__(self, model: bytes):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)
        pieces = {lib.id_to_piece(i).replace(SPACE, " ").encode(): lib.get_score(i) for i in range(lib.get_piece_size()) if not special(i)}
        for byte in range(256):
            pieces.setdefault(bytes([byte]), min(pieces.values()))
        self.pieces = sorted(pieces)
        ranks = np.argsort(np.argsort([-pieces[p] for p in self.pieces], kind="stable"))
        self.first_weights = np.log(1 / (ranks + 3.0))
        self.first_weights -= np.log(np.exp(self.first_weights).sum())
        inner = {b"": 0}  # beginnings of longer pieces have a row of their own
        for piece in self.pieces:
            for k in range(1, len(piece)):
                inner.setdefault(piece[:k], len(inner))
        self.next = np.full((len(inner), 256), -1, np.int32)
        self.piece = np.full((len(inner), 256), -1, np.int32)
        for prefix, row in inner.items():
            if prefix:
                self.next[inner[prefix[:-1]], prefix[-1]] = row
        for i, piece in enumerate(self.pieces):
            self.piece[inner[piece[:-1]], piece[-1]] = i

    def arcs(self, grid: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All places of pieces in the words: from, to, words and pieces."""
        for start in range(grid.shape[1]):
            words = np.flatnonzero(sizes > start)
            state, end = np.zeros(len(words), np.int32), start
            while len(words):
                byte = grid[words, end]
                end += 1
                piece = self.piece[state, byte]
                hit = piece >= 0
                if hit.any():
                    yield start, end, words[hit], piece[hit]
                state = self.next[state, byte]
                on = (state >= 0) & (sizes[words] > end)
                words, state = words[on], state[on]

    def probabilities(self, grid: np.ndarray, sizes: np.ndarray, weights: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word, and expected uses of the pieces if ``times`` is given."""
        forward = np.full((len(sizes), grid.shape[1] + 1), -np.inf)
        forward[:, 0] = 0
        arcs = []
        for start, end, words, piece in self.arcs(grid, sizes):
            forward[words, end] = np.logaddexp(forward[words, end], forward[words, start] + weights[piece])
            if times is not None:
                arcs.append((start, end, words, piece))
        total = forward[np.arange(len(sizes)), sizes]
        if times is None:
            return total, None
        backward, uses = np.full(forward.shape, -np.inf), np.zeros(len(weights))
        backward[np.arange(len(sizes)), sizes] = 0
        # arcs come by start, so from the last one on all that follows an arc is known
        for start, end, words, piece in reversed(arcs):
            after = weights[piece] + backward[words, end]
            backward[words, start] = np.logaddexp(backward[words, start], after)
            uses += np.bincount(piece, np.exp(forward[words, start] + after - total[words]) * times[words], len(weights))
        return total, uses


@lru_cache(maxsize=1)
def _lattice(model: bytes) -> Lattice:
    return Lattice(model)


def _grids(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of like length as rows of bytes behind a space: positions, grid and sizes."""
    data, offsets = raw_bytes(words)
    sizes = np.diff(offsets) + 1
    order = np.argsort(sizes, kind="stable")
    ends, start = np.cumsum(sizes[order]), 0
    while start < len(order):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _CHUNK)))
        rows = order[start:stop]
        grid = np.full((len(rows), int(sizes[rows[-1]])), 32, np.uint8)
        place = np.arange(grid.shape[1] - 1)
        inside = place < (sizes[rows] - 1)[:, None]
        grid[:, 1:][inside] = data[(offsets[rows][:, None] + place)[inside]]
        yield rows, grid, sizes[rows]
        start = stop


def learn(counts: DataFrame, kinds: int, model: bytes, rounds: int = 3) -> tuple[np.ndarray, float]:
    """Log weights of the pieces, and of a word's end, from the ``kinds`` distinct training words."""
    spark = counts.sparkSession
    weights = _lattice(model).first_weights
    proto = spark.sparkContext.broadcast(model)
    used = counts.where("n > 0").select("word")
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(weights)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = _lattice(proto.value), np.zeros(len(shared.value))
            for batch in batches:
                for _, grid, sizes in _grids(batch["word"]):
                    total += lattice.probabilities(grid, sizes, shared.value, np.ones(len(sizes)))[1]
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "uses"])

        # at most one row per piece of the vocabulary reaches the driver
        rows = used.mapInArrow(expect, "piece bigint, uses double").groupBy("piece").agg(F.sum("uses")).collect()
        uses = np.full(len(weights), 0.01)
        for piece, value in rows:
            uses[piece] += value
        everything = uses.sum() + kinds + 1
        weights = np.log(uses / everything)
        end = float(np.log((kinds + 1) / everything))
        shared.unpersist()
    return weights, end


def scored_words(counts: DataFrame, tokens: int, kinds: int, model: bytes) -> DataFrame:
    """Add ``score``, the natural log probability of each word, to the counts.

    ``tokens`` is the number of all training tokens, ``kinds`` that of distinct words.
    """
    weights, end = learn(counts, kinds, model)
    left = np.log(DISCOUNT * kinds + 1) if tokens else 0.0
    context = counts.sparkSession.sparkContext
    proto, shared = context.broadcast(model), context.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(proto.value)
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for rows, grid, sizes in _grids(batch["word"]):
                out[rows] = lattice.probabilities(grid, sizes, shared.value)[0]
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(batch["n"].to_numpy() - DISCOUNT, 0))
            out = np.logaddexp(whole, left + end + out) - np.log(tokens + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], ["word", "n", "total", "score"])

    return counts.mapInArrow(score, "word binary, n bigint, total bigint, score double")


def document_scores(docs: DataFrame, keep: list[str], text: str, words: DataFrame, base: str) -> DataFrame:
    """Sum the word scores of each whole text.

    ``words`` has ``word``, ``n``, ``total``, ``score`` and the column ``base``,
    another score to be summed alongside.  Returns ``keep``, ``n_words``,
    ``n_known`` (words with ``n > 0``), ``base`` and ``score``.
    """
    context = docs.sparkSession.sparkContext
    everything = words.agg(F.sum("total")).first()[0] or 0
    often = words.where(F.col("total") >= max(1, SHARE * everything)).select("word", "n", F.col(base).alias("base"), "score")
    table = often.toArrow().combine_chunks()  # at most 1 / SHARE rows
    shared = context.broadcast({c: table[c].combine_chunks() if isinstance(table[c], pa.ChunkedArray) else table[c] for c in table.column_names})
    data = docs.select(*keep, F.col(text).alias("_text"))
    names = [*keep, "_row", "_word", "_times", "n_words", "n_known", "base", "score"]
    schema = data.drop("_text").schema.add("_row", "long").add("_word", "binary").add("_times", "long")
    schema = schema.add("n_words", "long").add("n_known", "long").add("base", "double").add("score", "double")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = shared.value, TaskContext.get().partitionId() << 33
        values = [known[c].to_numpy().astype(float) for c in ("n", "base", "score")]
        for batch in batches:
            for part in text_slices(batch, "_text"):
                texts, n = Words(part["_text"]), part.num_rows
                kinds = texts.array().dictionary_encode()
                at = pc.index_in(kinds.dictionary.cast(pa.binary()), known["word"]).fill_null(-1).to_numpy()
                which, owner = kinds.indices.to_numpy(), texts.text
                place = at[which]
                found = place >= 0
                # bincount gives whole numbers where a slice has no frequent word
                sums = [np.bincount(owner[found], v[place[found]], n).astype(float) for v in ((values[0] > 0).astype(float), *values[1:])]
                columns = [part[c] for c in keep] + [
                    pa.array(row + np.arange(n)), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()), pa.array(texts.counts.astype(np.int64)),
                    pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
                # rarer words go on to the join, once per text
                pairs, times = np.unique(owner[~found] * len(kinds.dictionary) + which[~found], return_counts=True)
                m = len(pairs)
                rare = [pa.nulls(m, part[c].type) for c in keep] + [
                    pa.array(row + pairs // max(1, len(kinds.dictionary))), kinds.dictionary.take(pa.array(pairs % max(1, len(kinds.dictionary)))).cast(pa.binary()), pa.array(times),
                    *(pa.nulls(m, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(rare, names)
                row += n

    rows = saved(data.mapInArrow(look_up, schema), "likelihood-rows")
    rest = words.select(F.col("word").alias("_word"), "n", F.col(base).alias("_base"), F.col("score").alias("_score"))
    rare = rows.where("_word is not null").select("_row", "_word", "_times").join(rest, "_word")
    rare = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("_times")).otherwise(0)).alias("_known"),
        F.sum(F.col("_times") * F.col("_base")).alias("_base"), F.sum(F.col("_times") * F.col("_score")).alias("_score"),
    )
    add = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    whole = rows.where("_word is null").drop("_word", "_times")
    return whole.join(rare, "_row", "left").select(*keep, "n_words", add("n_known", "_known"), add("base", "_base"), add("score", "_score"))


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file's content, by default of the one in TOKENIZER_DIR."""
    with open(path or default_model(), "rb") as file:
        return file.read()
