"""Arrow-vectorized conversions between stored image bytes and feature arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _binary_parts(arr: pa.Array):
    """Offsets and data bytes of a (large) binary Arrow array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    width = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    offsets = np.frombuffer(arr.buffers()[1], dtype=width)[arr.offset: arr.offset + len(arr) + 1]
    data = arr.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), data


def byte_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """Rows of exactly ``width`` bytes as an ``(n, width)`` uint8 matrix."""
    offsets, data = _binary_parts(arr)
    lengths = np.diff(offsets)
    if len(lengths) and not np.all(lengths == width):
        raise ValueError(f"every image must hold exactly {width} bytes")
    return data[offsets[0]: offsets[-1]].reshape(-1, width)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _unit_bytes(col: pa.Array) -> pa.Array:
    offsets, data = _binary_parts(col)
    values = data[offsets[0]: offsets[-1]].astype(np.float64) / 255.0
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.array(values))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _int_bytes(col: pa.Array) -> pa.Array:
    offsets, data = _binary_parts(col)
    values = data[offsets[0]: offsets[-1]].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.array(values))


def unit_pixels(c: Column | str) -> Column:
    """Unsigned bytes, in stored order, scaled to [0, 1] as doubles."""
    return _unit_bytes(F.col(c) if isinstance(c, str) else c)


def int_pixels(c: Column | str) -> Column:
    """Unsigned bytes, in stored order, as integers 0–255."""
    return _int_bytes(F.col(c) if isinstance(c, str) else c)


SLICE_ROWS = 1024
"""Rows whose features are held as doubles at a time: they fit a core's cache, and memory does not grow with a batch."""


def row_slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """All rows of the batches in order, in slices of at most ``rows``; empty batches give none."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def feature_matrix(batch, width: int | None = None) -> np.ndarray:
    """The feature matrix of an Arrow batch or table.

    Uses a ``features`` list column when present, else a ``pixels`` binary
    column scaled by 1/255.
    """
    names = batch.schema.names
    if "features" in names:
        col = batch.column(names.index("features"))
        if isinstance(col, pa.ChunkedArray):
            col = col.combine_chunks()
        flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        n = len(col)
        return flat.reshape(n, -1) if n else np.zeros((0, width or 0))
    col = batch.column(names.index("pixels"))
    return byte_matrix(col, width or 784) / 255.0
