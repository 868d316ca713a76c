"""The physical plans keep filters and column pruning at the Parquet scan."""

import os

from shardfit.operators import regression_data
from shardfit.plans import regression
from shardfit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _untruncated(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")


def test_usable_rows_push_filters_and_prune(spark, small):
    _untruncated(spark)
    pts = read_table(spark, small, "xy_points")
    plan = _plan(regression_data.usable_points(pts, regression.MAIN_SERIES))
    assert "EqualTo(series_id,4100000001)" in plan
    assert "GreaterThanOrEqual(x,0.0)" in plan and "LessThanOrEqual(x,1.0)" in plan
    assert "recorded_at" not in plan and "source" not in plan


def test_scoring_reads_only_needed_columns(spark, small):
    plan = _plan(regression.affine_label(spark, small))
    assert "ReadSchema: struct<point_id:bigint,x:float>" in plan
    assert "Exchange" not in plan
    assert os.path.isdir(small)
