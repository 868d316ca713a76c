"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of its
text.  A document is cut greedily into phrases, each the longest match in the
sample; the text costs ``phrases * log2(sample size)`` bits in that language,
and the language with the lowest cost wins.

The sample is bounded: ``passages`` pieces of ``PASSAGE`` characters from at
most ``max_documents`` labelled documents per language, both chosen by hash.
Prediction reads whole texts.  They are parsed in blocks of ``BLOCK`` bytes,
many blocks at once, so one very long text costs no more than many short ones.
Each block begins with a new phrase at first.  Then the last phrase of the block before
is carried on into it until both ways of parsing meet, so the phrases are those
of the unbroken text.  Texts in which they do not meet, such as one letter
repeated, are parsed again from end to end.

Runs of characters other than letters count as one space, and A-Z as a-z.  A
text that is null, or has no letter, gets the language ``und`` and score 0.
The score is the winner's share when each language weighs ``2 ** -bits``.
Equal costs go to the language first in alphabetical order.  Without any
labelled text every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.llm.text import LOWER, raw_bytes, text_slices

PASSAGE = 200
BLOCK = 512
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def sample(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
           max_documents: int = 300, passages: int = 160) -> dict[str, str]:
    """A bounded sample of labelled text for each language."""
    order = F.xxhash64(key)
    chosen = (
        docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(lang).alias("_lang"), order.alias("_order"))
        .withColumn("_n", F.row_number().over(Window.partitionBy("_lang").orderBy("_order", "_key")))
        .where(F.col("_n") <= max_documents)
        .select("_key", "_lang")
        .distinct()
    )
    # at most max_documents small rows per language
    found = docs.select(F.col(key).alias("_key"), F.col(lang).alias("_lang"), F.col(text).alias("_text")).join(
        F.broadcast(chosen), ["_key", "_lang"]
    )
    at = F.explode(F.expr(f"sequence(0, cast((length(_text) - 1) / {PASSAGE} as int))"))
    pieces = found.where(F.length("_text") > 0).select("_lang", "_key", "_text", at.alias("_at")).select(
        "_lang", F.xxhash64("_key", "_at").alias("_order"), F.expr(f"substring(_text, _at * {PASSAGE} + 1, {PASSAGE})").alias("_piece")
    )
    ranked = pieces.withColumn("_n", F.row_number().over(Window.partitionBy("_lang").orderBy("_order", "_piece")))
    rows = ranked.where(F.col("_n") <= passages).select("_lang", "_n", "_piece").collect()
    out: dict[str, list[str]] = {}
    for row in sorted(rows):
        out.setdefault(row[0], []).append(row[2])
    return {k: "\n".join(v) for k, v in out.items()}


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with one space for each run of non-letters, and each text's offset."""
    data, offsets = raw_bytes(texts)
    data = LOWER[data]
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    kept = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))
    return np.where(letter, data, 32)[keep].astype(np.uint8), kept[offsets]


def _automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, size, last = [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        size.append(size[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if size[q] == size[p] + 1:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                size.append(size[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
        last = new
    return edges


@lru_cache(maxsize=1)
def _parser(samples: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]:
    """One table for all languages, built once in each Python worker.

    ``table[state * width + symbol]`` is the next state, negative where a new
    phrase begins.  Also returned: the symbol of each byte, each language's
    start state, the width, and the bits that a phrase costs.
    """
    texts = [_letters(pa.array([s]))[0] for s in samples]
    used = np.unique(np.concatenate(texts))
    symbol = np.zeros(256, np.uint8)
    symbol[used] = np.arange(1, len(used) + 1)
    width, tables, starts, base = len(used) + 1, [], [], 1
    for text in texts:
        edges = _automaton(symbol[text].tobytes())
        table = np.zeros((len(edges), width), np.int32)
        for state, out in enumerate(edges):
            for c, to in out.items():
                table[state, c] = base + to
        again = np.where(table[0] > 0, table[0], base)
        table = np.where(table > 0, table, -again)
        table[0] = -again
        tables.append(table.ravel())
        starts.append(base)
        base += len(edges)
    table = np.concatenate([np.zeros(width, np.int32), *tables])
    bits = np.array([np.log2(max(2, len(t))) for t in texts])
    return table, symbol, np.array(starts, np.int32), width, bits


def _breaks(data: bytes, table: memoryview, state: int, width: int) -> int:
    """How often a new phrase begins when the whole text is parsed in one go."""
    count = 0
    for symbol in data:
        state = table[state * width + symbol]
        if state < 0:
            count, state = count + 1, -state
    return count


def costs(texts: pa.Array, samples: tuple[str, ...]) -> np.ndarray:
    """Bits that each text (row) costs in each language (column)."""
    table, symbol, roots, width, bits = _parser(samples)
    data, offsets = _letters(texts)
    data = symbol[data]
    blocks = -(-np.diff(offsets) // BLOCK)
    text = np.repeat(np.arange(len(blocks)), blocks)
    place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = offsets[text] + place * BLOCK
    size = np.minimum(offsets[text + 1] - begin, BLOCK)
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(BLOCK), side="left")  # blocks longer than each step
    state = np.repeat(roots[:, None], len(text), axis=1)
    phrases = np.zeros(state.shape, np.int32)
    for step in range(int(size.max(initial=0))):
        n = active[step]
        following = table[state[:, :n] * width + data[begin[order[:n]] + step]]
        phrases[:, :n] += following < 0
        state[:, :n] = np.abs(following)
    ends, counts = np.empty_like(state), np.empty_like(phrases)
    ends[:, order], counts[:, order] = state, phrases

    # carry phrases on over the borders of blocks
    language, block = np.nonzero(np.broadcast_to(place > 0, ends.shape))
    carried, fresh = ends[language, block - 1], roots[language]
    for step in range(BLOCK):
        apart = (carried != fresh) & (step < size[block])
        language, block, carried, fresh = language[apart], block[apart], carried[apart], fresh[apart]
        if not len(block):
            break
        seen = data[begin[block] + step]
        carried, fresh = table[carried * width + seen], table[fresh * width + seen]
        counts[language, block] += (carried < 0).astype(np.int32) - (fresh < 0)
        carried, fresh = np.abs(carried), np.abs(fresh)
    out = np.stack([np.bincount(text, weights=row, minlength=len(texts)) for row in counts], axis=1)
    # ways that are still apart at the end of a full block matter to the next one
    open_ = (carried != fresh) & (offsets[text[block] + 1] > begin[block] + BLOCK)
    for k, t in np.unique(np.stack([language[open_], text[block[open_]]], axis=1), axis=0):
        out[t, k] = _breaks(data[offsets[t] : offsets[t + 1]].tobytes(), memoryview(table), int(roots[k]), width)
    return out * bits


def predict(docs: DataFrame, samples: dict[str, str], keep: list[str], text: str = "text") -> DataFrame:
    """Select ``keep`` and add ``lang_pred`` and ``score`` for each row."""
    languages = sorted(samples)
    known = tuple(samples[k] for k in languages)
    data = docs.select(*keep, F.col(text).alias("_text"))
    schema = data.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                texts = part["_text"]
                readable = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
                if known:
                    cost = costs(texts, known)
                    share = 1 / np.exp2(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
                    best = np.where(readable, cost.argmin(axis=1), best)
                    score = np.where(readable, share, 0.0)
                columns = [part[c] for c in keep] + [pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return data.mapInArrow(run, schema)
