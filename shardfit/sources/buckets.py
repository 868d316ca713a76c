"""A keyed Parquet table in buckets, for merging arriving rows.

Every row has a ``bucket``, such as a range of neighbouring keys.  A merge reads and
rewrites only the buckets that its rows fall into, so its cost does not grow with the
table.  A small manifest names each bucket's current version; readers see one version
of each bucket and therefore one row per key, without any merging of their own.

Merges are numbered.  Repeating one changes nothing, and one that broke off is done
anew.  Folders of replaced buckets are deleted if this object has written them;
those of earlier runs stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.session import delete_folder
from shardfit.sources.versioned import VersionedTable


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        """``schema`` lists the columns without ``bucket``."""
        self.spark, self.rows, self.schema = spark, f"{root}/rows", schema
        self.manifest = VersionedTable(spark, f"{root}/manifest")
        self._written: set[int] = set()

    def version(self) -> int:
        """Number of the last merge, 0 before the first."""
        return self.manifest.version() or 0

    def _current(self) -> DataFrame:
        current = self.manifest.read()
        return self.spark.createDataFrame([], "bucket long, version long") if current is None else current

    def read(self, since: int = 0) -> DataFrame:
        """The rows and their ``bucket``; only buckets changed after merge ``since``."""
        if not self.version():
            return self.spark.createDataFrame([], T.StructType(self.schema.fields + [T.StructField("bucket", T.LongType())]))
        return self._rows_of(self._current().where(F.col("version") > since))

    def _rows_of(self, buckets: DataFrame) -> DataFrame:
        # bucket and version are partition columns, so other folders are not read
        schema = T.StructType(self.schema.fields + [T.StructField("version", T.LongType()), T.StructField("bucket", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.rows).join(buckets, ["version", "bucket"]).select(*self.schema.names, "bucket")

    def merge(self, number: int, rows: DataFrame, pick: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Merge rows, which have a ``bucket``, as merge ``number``.

        ``pick`` reduces old and new rows of the touched buckets to one per key.
        Without it the new rows replace these buckets.
        """
        if number <= self.version():
            return
        rows = rows.select(*self.schema.names, F.col("bucket").cast("long").alias("bucket")).persist()
        before, touched = self._current(), rows.select("bucket").distinct()
        replaced = before.join(touched, "bucket", "left_semi").persist()
        merged = rows
        if pick is not None:
            merged = pick(self._rows_of(replaced).unionByName(rows) if self.version() else rows)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.rows}/version={number}")
        after = before.join(touched, "bucket", "left_anti").unionByName(touched.withColumn("version", F.lit(number).cast("long")))
        self.manifest.write_version(number, after)
        for old in replaced.where(F.col("version").isin(list(self._written))).toLocalIterator():
            delete_folder(self.spark, f"{self.rows}/version={old['version']}/bucket={old['bucket']}")
        self._written.add(number)
        replaced.unpersist()
        rows.unpersist()
