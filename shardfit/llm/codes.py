"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

``fit`` learns one codebook per part with a fixed number of rounds; every round
assigns all vectors and sums them up inside the tasks, so that only the sums of
each entry travel.  All arithmetic is on whole numbers and exact, which makes
codes and errors the same on every cluster.

Vectors are the ``ints`` of ``vectors.integer_vectors``.  Widths that the parts
do not divide, and shorter vectors, are filled up with zeros.  Of equally near
entries the first counts.  Repeated rows count each; rows with a null key get a
code, and start a codebook only if too few others are there.  Without any row
the codebooks are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.llm.vectors import matrix, products

_ROWS = 1 << 14


def _parts(batches: Iterator[pa.RecordBatch], width: int, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of a bounded size with their vectors as rows × parts × components."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            piece = batch.slice(at, _ROWS)
            yield piece, matrix(piece["ints"], width * parts).astype(np.int64).reshape(-1, parts, width)


def nearest(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part the nearest entry and its squared distance."""
    codes, errors = np.zeros(x.shape[:2], np.int64), np.zeros(x.shape[:2], np.int64)
    for part, entries in enumerate(codebooks):
        # the square of the vector itself is the same for all entries
        distance = (entries**2).sum(axis=1) - 2 * products(x[:, part], entries)
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance.min(axis=1) + (x[:, part] ** 2).sum(axis=1)
    return codes, errors


def fit(rows: DataFrame, key: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as an array of parts × entries × components.

    They start as the vectors with the ``entries`` smallest keys.  An entry that
    no vector is nearest to stays as it was.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    width = -(-(rows.agg(F.max(F.size("ints"))).first()[0] or 0) // parts)
    first = rows.orderBy(F.col(key).asc_nulls_last(), "ints").limit(entries).select("ints").toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, width), np.int64)
    start = matrix(first["ints"].combine_chunks(), width * parts).astype(np.int64)
    codebooks = start.reshape(-1, parts, width).transpose(1, 0, 2).copy()
    names = ["part", "entry", "n", "total"]
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            n, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
            for _, x in _parts(batches, width, parts):
                codes = nearest(x, codebooks)[0]
                for part, entry in np.ndindex(n.shape):
                    own = codes[:, part] == entry
                    n[part, entry] += own.sum()
                    total[part, entry] += x[own, part].sum(axis=0)
            part, entry = np.nonzero(n)
            columns = [pa.array(part), pa.array(entry), pa.array(n[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names)

        sums = rows.select("ints").mapInArrow(add_up, "part bigint, entry bigint, n bigint, total array<bigint>")
        sums = sums.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)])
        codebooks = codebooks.copy()
        for part, entry, n, *total in sums.collect():  # one row per entry of a codebook
            codebooks[part, entry] = np.array(total, np.int64) // n
    return codebooks


def encode(rows: DataFrame, keep: list[str], codebooks: np.ndarray) -> DataFrame:
    """Select ``keep`` and add ``code`` (two hex digits per part) and ``error`` (summed squared distances)."""
    parts, _, width = codebooks.shape
    data = rows.select(*keep, "ints")
    schema = data.drop("ints").schema.add("code", "binary").add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _parts(batches, width, parts):
            codes, errors = nearest(x, codebooks)
            raw = pa.py_buffer(np.ascontiguousarray(codes, dtype=np.uint8))
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(x), [None, raw]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch[c] for c in keep] + [code, pa.array(errors.sum(axis=1))], schema.names)

    return data.mapInArrow(run, schema).withColumn("code", F.lower(F.hex("code")))
