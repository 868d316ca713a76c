"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text is a row of symbols, at first its characters.  All adjacent pairs whose
joined string is a piece stand on an agenda ordered by the piece's score, ties
by position; the best pair is merged, its new neighbours join the agenda, and
so on until no pair is left.  Characters that are no piece become their bytes.

No piece has a space after another character, so a text falls into units (a
run of spaces and the characters up to the next space) that are merged apart.
Equal units of a slice are merged once, all units side by side: each round
takes the first pair from every unit's agenda.  Long units (text without
spaces) use a priority queue instead, with the same result.  A Python process
remembers the ids of up to 262,144 short units for its later slices.

If the model normalises text, that is done first.  Every text's ids are checked
against the sentencepiece library: ``agrees`` is false where the two differ, and
the ids stay those found here.  A null or empty text has no ids and decodes
to an empty text.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.llm.text import raw_bytes, text_slices

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
_SLICE_BYTES = 1 << 19  # text that is encoded and checked at a time
_LONG = 48  # symbols above which a unit has its own priority queue
_KNOWN = 1 << 18  # units whose ids a process remembers, about 50 MB
_NONE = np.int64(1) << np.int64(62)


def default_model() -> str:
    """The vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Vocabulary:
    """Pieces of a merge-type model as lookup tables."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        sample = "Ａ  ﬁ É"  # changed by any normalisation of width, ligatures, case or spaces
        self.normalises = lib.normalize(sample) != SPACE + sample.replace(" ", SPACE)
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self.byte = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # characters that occur in pieces without being one get ids of their own
        for c in sorted({c for piece in self.ids for c in piece} - set(self.ids)):
            self.ids[c] = len(self.ids) + size
        self.size = size
        scores = {i: lib.get_score(i) for i in plain}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for piece, i in self.ids.items():
            for k in range(1, len(piece)):
                left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (ranks[scores[i]], i)
        self.pairs = pairs
        self.keys = pd.Index(list(pairs), dtype="int64")
        self.rank, self.joined = np.array(list(pairs.values()), np.int64).reshape(-1, 2).T.copy()
        single = {int.from_bytes(c.encode(), "little"): i for c, i in self.ids.items() if len(c) == 1}
        self.codes = np.array(sorted(single), np.int64)
        self.singles = np.array([single[c] for c in self.codes.tolist()], np.int64)
        self.known: dict[bytes, bytes] = {}  # units and their ids as 32-bit integers

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of each joined pair; rank ``_NONE`` if it is no piece."""
        at = self.keys.get_indexer(left << 32 | right)  # -1 if it is none; so are all keys of a negative symbol
        return np.where(at >= 0, self.rank[at], _NONE), self.joined[at]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Positions that remain and their symbols, by one priority queue."""
        n = len(symbols)
        before, after, agenda = list(range(-1, n - 1)), [*range(1, n), -1], []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and min(symbols[left], symbols[right]) >= 0:
                if found := self.pairs.get(symbols[left] << 32 | symbols[right]):
                    heapq.heappush(agenda, (found[0], left, right, symbols[left], symbols[right], found[1]))

        for k in range(n - 1):
            offer(k, k + 1)
        while agenda:
            _, left, right, a, b, joined = heapq.heappop(agenda)
            if after[left] != right or symbols[left] != a or symbols[right] != b:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = joined, -2
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            after[right] = -2
            offer(before[left], left)
            offer(left, after[left])
        return symbols


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _merge(vocabulary: Vocabulary, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge all units side by side; returns each symbol left and its place."""
    if not len(symbols):
        return symbols, symbols
    place, done = np.arange(len(symbols)), []
    rank, joined = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
    changed = np.arange(len(symbols))
    while len(symbols):
        # look up the pairs that begin at new symbols or end with them
        pair = changed[changed < len(symbols) - 1]
        rank[changed] = _NONE
        found, joined[pair] = vocabulary.ranks_of(symbols[pair], symbols[pair + 1])
        rank[pair] = np.where(unit[pair] == unit[pair + 1], found, _NONE)
        first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
        best = np.minimum.reduceat(rank, first)
        open_ = best < _NONE
        sizes = np.diff(np.append(first, len(symbols)))
        again = np.repeat(open_, sizes)
        done.append((place[~again], symbols[~again]))
        hit = np.flatnonzero(rank == np.repeat(np.where(open_, best, -1), sizes))
        at = hit[np.append(True, unit[hit[1:]] != unit[hit[:-1]])] if len(hit) else hit
        symbols[at] = joined[at]
        again[at + 1] = False
        new = (np.cumsum(again) - 1)[at]
        changed = np.concatenate((new, new[new > 0] - 1))
        open_at = np.flatnonzero(again)
        symbols, unit, place, rank, joined = (x[open_at] for x in (symbols, unit, place, rank, joined))
    places, values = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(places)
    return places[order], values[order]


def _unit_ids(units: pa.LargeBinaryArray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all units one after another, and how many each has."""
    body, borders = raw_bytes(units)
    at = np.flatnonzero((body & 0xC0) != 0x80)  # first byte of each character
    width = np.diff(np.append(at, len(body)))
    padded, code = np.append(body, np.zeros(4, np.uint8)).astype(np.int64), np.zeros(len(at), np.int64)
    for k in range(4):
        code |= np.where(width > k, padded[at + k], 0) << (8 * k)
    found = np.minimum(np.searchsorted(vocabulary.codes, code), len(vocabulary.codes) - 1)
    symbols = np.where(vocabulary.codes[found] == code, vocabulary.singles[found], -1)
    unit = np.searchsorted(borders, at, side="right") - 1

    long = np.bincount(unit, minlength=len(units))[unit] > _LONG
    place, value = _merge(vocabulary, symbols[~long], unit[~long])
    places, values = [np.flatnonzero(~long)[place]], [value]
    if long.any():
        spans = np.flatnonzero(long)
        for span in np.split(spans, np.flatnonzero(np.diff(unit[spans])) + 1):
            merged = np.array(vocabulary.merge_long(symbols[span].tolist()))
            places.append(span[merged != -2])
            values.append(merged[merged != -2])
    place, value = np.concatenate(places), np.concatenate(values)
    order = np.argsort(place)
    place, value = place[order], value[order]

    # a character that is no piece becomes one id for each of its bytes
    lone = (value < 0) | (value >= vocabulary.size)
    count = np.where(lone, width[place], 1)
    ids = np.repeat(value, count)
    inner = np.arange(len(ids)) - np.repeat(np.cumsum(count) - count, count)
    spelt = np.repeat(lone, count)
    ids[spelt] = vocabulary.byte[body[np.repeat(at[place], count)[spelt] + inner[spelt]]]
    return ids.astype(np.int32), np.bincount(unit[place], weights=count, minlength=len(units)).astype(np.int64)


def _remembered_ids(units: pa.LargeBinaryArray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``_unit_ids``; only units that are not remembered are merged."""
    body, borders = raw_bytes(units)
    data, ends, known = body.tobytes(), borders.tolist(), vocabulary.known
    names = [data[start:end] for start, end in zip(ends, ends[1:])]
    found = [known.get(name) for name in names]
    new = [k for k, ids in enumerate(found) if ids is None]
    if new:
        ids, sizes = _unit_ids(units.take(pa.array(new)), vocabulary)
        data, ends = ids.tobytes(), (np.cumsum(sizes) * ids.itemsize).tolist()
        for k, start, end in zip(new, [0, *ends], ends):
            found[k] = data[start:end]
        if len(known) + len(new) > _KNOWN:
            known.clear()
        known.update((names[k], found[k]) for k in new[:_KNOWN] if len(names[k]) <= _LONG)
    return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


def encode(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after another, and each text's offset."""
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
    texts = pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_replace_slice(texts, 0, 0, " "), texts)
    data, offsets = raw_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    blank = data == 32
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(data))
    units = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    ).dictionary_encode()
    which = units.indices.to_numpy()

    ids, sizes = _remembered_ids(units.dictionary, vocabulary)
    lengths = sizes[which]
    total = np.concatenate(([0], np.cumsum(lengths)))
    from_ = np.repeat((np.cumsum(sizes) - sizes)[which] - total[:-1], lengths) + np.arange(total[-1])
    return ids[from_], total[np.searchsorted(starts, offsets)]


def checked(texts: pa.Array, vocabulary: Vocabulary) -> list[pa.Array]:
    """Ids of each text, what they decode to, and whether the library finds the same ids."""
    library, plain = vocabulary.library, texts.fill_null("").to_pylist()
    if vocabulary.normalises:
        # ``encode`` puts the first space back
        texts = pa.array([library.normalize(text).removeprefix(SPACE) for text in plain], pa.large_string())
    ids, offsets = encode(texts, vocabulary)
    own = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
    agrees = [np.array_equal(a, b) for a, b in zip(own, library.encode(plain, num_threads=1, return_type="numpy"))]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
    return [lists, pa.array(library.decode(own, num_threads=1), pa.string()), pa.array(agrees)]


def tokenize(docs: DataFrame, keep: list[str], text: str = "text", model: str | None = None) -> DataFrame:
    """Select ``keep`` and add ``ids``, ``decoded`` and ``agrees`` for each whole text.

    ``model`` is the path of a ``.model`` file that the calling process can
    read; its half a megabyte is sent to the tasks.
    """
    with open(model or default_model(), "rb") as file:
        proto = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(proto)
    data = docs.select(*keep, F.col(text).alias("_text"))
    schema = data.drop("_text").schema.add("ids", T.ArrayType(T.IntegerType())).add("decoded", "string").add("agrees", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for part in text_slices(batch, "_text", _SLICE_BYTES):
                columns = [part[c] for c in keep] + checked(part["_text"], vocabulary)
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return data.mapInArrow(run, schema)
