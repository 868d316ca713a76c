"""Vectors as whole numbers, and exact inner products of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 26
"""Scaled components stay below this, so that scores of up to 2,048 of them fit 64 bits."""


def integer_vectors(table: DataFrame, keep: list[str], vector: str, scale: int) -> DataFrame:
    """Select ``keep`` and add ``ints``, each component times ``scale`` rounded down.

    Rows go if the vector is null or has a component that is null, not finite,
    or not below ``LIMIT`` once scaled.
    """
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(LIMIT / scale), F.lit(False)))
    ints = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("int"))
    return table.where(F.col(vector).isNotNull() & fits).select(*keep, ints.alias("ints"))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, shorter ones filled up with zeros."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    if len(flat) == len(lists) * width and (sizes == width).all():
        return flat.reshape(len(lists), width)
    out = np.zeros((len(lists), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def limbs(x: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Parts of ``bits`` bits that add up to ``x`` once shifted back; the last one is signed."""
    while np.abs(x).max(initial=0) >= 1 << bits:
        yield (x & ((1 << bits) - 1)).astype(np.float64)
        x = x >> bits
    yield x.astype(np.float64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two int64 matrices, exact as long as they fit 64 bits.

    float64 adds up whole numbers without an error below 2^53.  The numbers are
    therefore cut into limbs that keep each matrix product below that, and the
    partial products are put together in int64.
    """
    bits = (53 - a.shape[1].bit_length()) // 2
    right = list(limbs(b, bits))
    out = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(limbs(a, bits)):
        for j, other in enumerate(right):
            out += (left @ other.T).astype(np.int64) << (bits * (i + j))
    return out
