"""Column functions built from Spark's own expressions."""

from shardfit.functions.columns import (
    affine,
    hash_uniform,
    hash_uint32,
    is_finite,
    normalized_text,
    one_hot,
)

__all__ = ["affine", "hash_uniform", "hash_uint32", "is_finite", "normalized_text", "one_hot"]
