"""Regression examples: cleaning, quality accounting and labelled inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.functions import affine, is_finite


def usable_condition(x: Column | str = "x", y: Column | str = "y") -> Column:
    """x and y non-null and finite, and x inside [0, 1]."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return is_finite(xc) & is_finite(yc) & (xc.cast("double") >= 0) & (xc.cast("double") <= 1)


def rejection_reason(x: Column | str = "x", y: Column | str = "y") -> Column:
    """First matching reason: null, nonfinite, unscaled, else usable."""
    xc = (F.col(x) if isinstance(x, str) else x).cast("double")
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    return (
        F.when(xc.isNull() | yc.isNull(), F.lit("null"))
        .when(~is_finite(xc) | ~is_finite(yc), F.lit("nonfinite"))
        .when((xc < 0) | (xc > 1), F.lit("unscaled"))
        .otherwise(F.lit("usable"))
    )


def usable_points(points: DataFrame, series_id: int | None = None) -> DataFrame:
    """One row per usable point_id: ``point_id, series_id, x, y`` as doubles.

    Rows sharing a point_id are identical copies, so deduplication keeps any
    one of them; the partial aggregate collapses copies before the shuffle,
    so a heavily repeated point costs nothing extra.
    """
    df = points
    if series_id is not None:
        df = df.where(F.col("series_id") == F.lit(series_id))
    return (
        df.where(usable_condition())
        .select(
            "point_id",
            "series_id",
            F.col("x").cast("double").alias("x"),
            F.col("y").cast("double").alias("y"),
        )
        .dropDuplicates(["point_id"])
    )


def classified_points(points: DataFrame) -> DataFrame:
    """One row per distinct point_id with its ``reason`` (usable or why not)."""
    return points.select("point_id", "series_id", "x", "y").dropDuplicates(["point_id"]).select(
        "point_id", "series_id", rejection_reason().alias("reason")
    )


def quality_report(points: DataFrame) -> DataFrame:
    """Per series: rows, distinct points, repeats and counts per reason.

    Two aggregates joined on series_id: raw row counts, and reason counts over
    distinct points.  Repeating or reordering input rows changes nothing.
    """
    raw = points.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))
    per = classified_points(points)
    reasons = per.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("distinct_points"),
        *[
            F.sum((F.col("reason") == F.lit(r)).cast("long")).alias(f"{r}_rows")
            for r in ("null", "nonfinite", "unscaled", "usable")
        ],
    )
    return raw.join(reasons, "series_id").select(
        "series_id",
        "rows",
        "distinct_points",
        (F.col("rows") - F.col("distinct_points")).alias("repeated"),
        "null_rows",
        "nonfinite_rows",
        "unscaled_rows",
        "usable_rows",
    )


def rejected_points(points: DataFrame) -> DataFrame:
    """The quarantine: distinct points that training skips, with the reason."""
    return classified_points(points).where(F.col("reason") != F.lit("usable"))


def affine_label(df: DataFrame, x: str = "x", slope: float = 0.68, intercept: float = 1.2,
                 out: str = "label") -> DataFrame:
    """Attach the noiseless target ``slope * x + intercept``."""
    return df.withColumn(out, affine(x, slope, intercept))


def event_examples(events: DataFrame) -> DataFrame:
    """Noisy regression examples built from event values.

    ``x = value / 100`` and ``y = 0.68 x + 1.2 + (user_id mod 11 - 5) / 100``;
    the deterministic noise keeps a single batch from telling the whole story.
    Rows with a null event_id, user_id or value are left out; repeats stay.
    """
    x = F.col("value").cast("double") / F.lit(100.0)
    noise = (F.col("user_id") % F.lit(11) - F.lit(5)).cast("double") / F.lit(100.0)
    return events.where(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull()
    ).select(
        "event_id",
        "user_id",
        "value",
        x.alias("x"),
        (affine(x, 0.68, 1.2) + noise).alias("y"),
    )


def usable_months(points: DataFrame) -> DataFrame:
    """One row per usable point_id: ``series_id, month, x, y``; ``month`` is the first day of the month in UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("CAST(floor(unix_micros(recorded_at) / 86400000000) AS INT)"))
    rows = points.where(usable_condition()).select(
        "point_id", "series_id", F.trunc(day, "month").alias("month"), F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    return rows.dropDuplicates(["point_id"]).drop("point_id")
