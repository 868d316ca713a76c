"""Digit images: validation, the training candidates and the holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions import normalized_text, one_hot
from shardfit.functions.pixels import unit_pixels
from shardfit.operators.ranking import with_position

SIDE = 28
PIXELS = SIDE * SIDE
CLASSES = 10


def distinct_images(images: DataFrame) -> DataFrame:
    """One row per image_id; rows sharing an image_id are identical copies."""
    return images.dropDuplicates(["image_id"])


def image_status(images: DataFrame) -> DataFrame:
    """Per distinct image: status (first failing check, else ok) and split.

    Checks in order: short_pixels (byte count differs from height·width),
    bad_size (not 28×28), no_label, bad_label (outside 0–9).  The split is
    trimmed and lower-cased; null stays null.
    """
    # the length is taken first, so that no image is shuffled for a status
    d = distinct_images(images.select("image_id", "split", "label", "height", "width", F.length("pixels").alias("bytes")))
    status = (
        F.when(F.col("bytes") != F.col("height") * F.col("width"), F.lit("short_pixels"))
        .when((F.col("height") != SIDE) | (F.col("width") != SIDE), F.lit("bad_size"))
        .when(F.col("label").isNull(), F.lit("no_label"))
        .when((F.col("label") < 0) | (F.col("label") >= CLASSES), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )
    return d.select("image_id", status.alias("status"), normalized_text("split").alias("split"))


def well_formed(images: DataFrame) -> DataFrame:
    """Distinct 28×28 images holding exactly 784 bytes (label not checked)."""
    ok = (F.col("height") == SIDE) & (F.col("width") == SIDE) & (F.length("pixels") == PIXELS)
    return distinct_images(images.where(ok))


def labelled(images: DataFrame) -> DataFrame:
    """Well-formed images whose label is 0–9."""
    return well_formed(images.where(F.col("label").between(0, CLASSES - 1)))


def holdout_split(images: DataFrame, pixels: bool = True) -> DataFrame:
    """Usable non-test images with ``pos`` and split train or validation.

    Candidates are ranked by image_id; the first ``v`` are validation, where
    ``v = 5000`` from 60,000 candidates on and ``floor(n / 12)`` below.
    Returns image_id, label, pos and split.  Only ids and labels are ranked;
    with ``pixels`` the images are joined back afterwards.
    """
    ok = (F.col("height") == SIDE) & (F.col("width") == SIDE) & (F.length("pixels") == PIXELS)
    usable = images.where(ok & F.col("label").between(0, CLASSES - 1)).where(
        normalized_text("split").isNull() | (normalized_text("split") != F.lit("test"))
    )
    cand = distinct_images(usable.select("image_id", "label"))
    ranked = with_position(cand, ["image_id"], pos="pos", total="_n")
    v = F.when(F.col("_n") >= 60000, F.lit(5000)).otherwise(F.expr("_n div 12"))
    split = ranked.withColumn(
        "split", F.when(F.col("pos") < v, F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_n")
    if not pixels:
        return split
    return split.join(distinct_images(usable.select("image_id", "pixels")), "image_id")


def training_set(images: DataFrame) -> DataFrame:
    """image_id, split, label, features (bytes/255) and one-hot target."""
    return holdout_split(images).select(
        "image_id", "split", "label", unit_pixels("pixels").alias("features"),
        one_hot("label", CLASSES).alias("target"),
    )
