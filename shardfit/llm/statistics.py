"""Countable facts about documents, from which quality models are learned.

For each text (null: empty) ``document_counts`` gives whole numbers only:

* ``n_bytes``, ``n_chars`` and ``n_lines`` (pieces between line feeds);
* ``n_words``, ``word_chars`` (code points in words), ``n_distinct`` words;
* ``n_symbols`` (characters of ``#*$%&|<>``), ``n_upper``, ``n_letters``
  (ASCII letters and all non-ASCII characters), ``n_digits``, ``n_marks``
  (``!`` and ``?``), ``n_stops`` (``.``, ``,``, ``;``, ``:``);
* ``n_dup_lines``: lines with a word that equal an earlier line of the text;
* ``n_repeat_words``: words inside eight-word windows that occur at least
  twice in the text, the first occurrence included;
* ``n_echo_words``: words equal to the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.llm.text import SPACE, Words, count_in, mix, text_slices, windows

COUNTS = [
    "n_bytes", "n_chars", "n_lines", "n_words", "word_chars", "n_distinct", "n_symbols", "n_upper",
    "n_letters", "n_digits", "n_marks", "n_stops", "n_dup_lines", "n_repeat_words", "n_echo_words",
]
WINDOW = 8


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _members(b"#*$%&|<>")
_UPPER = _members(bytes(range(65, 91)))
_LETTER = _members(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(192, 256)))
_DIGIT = _members(b"0123456789")
_MARK = _members(b"!?")
_STOP = _members(b".,;:")
_FIRST = np.ones(256, bool)  # bytes that begin a UTF-8 character
_FIRST[128:192] = False


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """For each key whether an earlier one equals it."""
    order = np.argsort(keys, kind="stable")
    before = np.zeros(len(keys), bool)
    before[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return before


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text, and how many of them repeat an earlier one."""
    n = len(offsets) - 1
    feed = data == 10
    cuts = np.flatnonzero(feed)
    lines = count_in(feed, offsets) + 1
    # line borders in the data without line feeds, text borders included
    borders = np.sort(np.concatenate((cuts + 0.5, offsets[:-1].astype(float))))
    passed = np.concatenate(([0], np.cumsum(feed, dtype=np.int64)))
    starts = np.ceil(borders).astype(np.int64)
    starts = np.append(starts - passed[starts], len(data) - len(cuts))
    body = data[~feed]
    array = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(body))]
    )
    ids = array.dictionary_encode().indices.to_numpy().astype(np.uint64)
    text = np.repeat(np.arange(n), lines)
    full = count_in(~SPACE[body], starts) > 0
    before = _seen_before((text[full].astype(np.uint64) << np.uint64(32)) + ids[full])
    return lines, np.bincount(text[full][before], minlength=n)


def document_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    words = Words(texts)
    data, offsets, n = words.data, words.offsets, len(texts)
    text, hashes = words.text, words.hashes()
    borders = words.starts[words.first]
    out = {"n_bytes": np.diff(offsets), "n_chars": count_in(_FIRST[data], offsets), "n_words": words.counts}
    out["word_chars"] = count_in(_FIRST[words.body], borders)
    for name, table in (
        ("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_letters", _LETTER),
        ("n_digits", _DIGIT), ("n_marks", _MARK), ("n_stops", _STOP),
    ):
        out[name] = count_in(table[data], offsets)
    out["n_lines"], out["n_dup_lines"] = _duplicate_lines(data, offsets)
    kinds = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    out["n_distinct"] = np.bincount((kinds[new] >> np.uint64(48)).astype(np.int64), minlength=n)
    echo = np.zeros(len(text), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    out["n_echo_words"] = np.bincount(text[echo], minlength=n)
    runs = windows(hashes, WINDOW)
    inside = np.flatnonzero(text[: len(runs)] == text[len(text) - len(runs) :])
    keys = runs[inside] ^ mix(text[inside].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(text), bool)
    if len(twice):
        at = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)]
        starts = inside[at == keys]
        for k in range(WINDOW):
            covered[starts + k] = True
    out["n_repeat_words"] = np.bincount(text[covered], minlength=n)
    return out


def with_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Select ``keep`` and the counts of each row's whole text."""
    data = docs.select(*keep, F.col(text).alias("_text"))
    schema = data.drop("_text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                counts = document_counts(part["_text"])
                columns = [part[c] for c in keep] + [pa.array(counts[c], pa.int64()) for c in COUNTS]
                yield pa.RecordBatch.from_arrays(columns, [*keep, *COUNTS])

    return data.mapInArrow(run, schema)
