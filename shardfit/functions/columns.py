"""Column expressions shared by the jobs.

All of these are plain Spark SQL expressions, so they stay inside whole-stage
code generation and are pushed and pruned like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True when the value is non-null and neither NaN nor infinite."""
    d = _col(c).cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))


def affine(c: Column | str, slope: float, intercept: float) -> Column:
    """``slope * c + intercept`` in double precision."""
    return _col(c).cast("double") * F.lit(float(slope)) + F.lit(float(intercept))


def normalized_text(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    return F.lower(F.trim(_col(c), F.lit(" \t\n\r\f\v")))


def one_hot(label: Column | str, classes: int = 10) -> Column:
    """Dense 0/1 vector with 1.0 at the 0-based index ``label``."""
    lab = _col(label)
    return F.array(*[(lab == F.lit(k)).cast("double") for k in range(classes)])


def hash_uint32(*parts: Column | str) -> Column:
    """First 8 hex digits of md5 of the parts joined by ':', as an unsigned int.

    Depends only on the values, never on partitioning or row order, so it is
    a reproducible source of randomness for shuffles and sampling.
    """
    text = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_uniform(*parts: Column | str) -> Column:
    """``hash_uint32(parts) / 2**32``: a uniform number in [0, 1)."""
    return hash_uint32(*parts).cast("double") / F.lit(4294967296.0)
