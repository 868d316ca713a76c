"""Words of many texts at once, as NumPy arrays over an Arrow buffer.

A word is a run of bytes other than white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A-Z lower-cased.  A null text
has no words.  Texts are handled in slices of a few MB, so memory does not
depend on how many rows an Arrow batch holds; a longer single text is a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20
_SLICE_ROWS = 1 << 15


def text_slices(batch: pa.RecordBatch, column: str, size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most 32,768 rows with about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        stop = min(stop, start + _SLICE_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after another, and each text's offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def count_in(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many entries of ``mask`` are true between consecutive offsets."""
    if len(offsets) < 2:
        return np.zeros(0, np.int64)
    padded = np.append(mask.view(np.uint8), np.uint8(0))
    sums = np.add.reduceat(padded, offsets[:-1], dtype=np.int64)
    if offsets[-1] < len(mask):
        sums[-1] -= np.count_nonzero(mask[offsets[-1] :])
    return np.where(np.diff(offsets) > 0, sums, 0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal inputs give equal outputs, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words:
    """The words of a column of texts.

    ``body`` holds the lower-cased bytes of all words without the white space,
    word ``i`` being ``body[starts[i]:starts[i + 1]]``; text ``t`` has the words
    ``first[t]`` to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = raw_bytes(texts)
        keep = ~SPACE[data]
        begins = keep.copy()
        begins[1:] &= ~keep[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = keep[inner]
        at = np.flatnonzero(begins)
        kept = np.cumsum(keep, dtype=np.int64)
        self.body = LOWER[data[keep]]
        self.starts = np.append(kept[at] - 1, len(self.body))
        self.first = np.searchsorted(at, offsets)
        self.counts = np.diff(self.first)
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def text(self) -> np.ndarray:
        """For each word the position of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def array(self) -> pa.Array:
        """The words as an Arrow column, without a copy."""
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(self.starts), pa.py_buffer(self.body)]
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        if not len(self):
            return np.zeros(0, np.uint64)
        sizes = np.diff(self.starts)
        place = np.arange(len(self.body)) - np.repeat(self.starts[:-1], sizes)
        powers = np.full(int(sizes.max()), _BASE)
        powers = np.multiply.accumulate(powers)
        terms = powers[place] * (self.body + np.uint64(1))
        return mix(np.add.reduceat(terms, self.starts[:-1]) + sizes.astype(np.uint64))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive hashes (order matters)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _BASE
        out += hashes[k : n + k]
        out ^= out >> np.uint64(29)
    return mix(out)
