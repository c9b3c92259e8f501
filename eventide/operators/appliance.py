"""Keyed appliance tables kept up to date from inbox files: latest setting values and registry.

Both tables are reductions with a total order (``max_by`` on an ordering struct), so merging a
batch is ``reduce(existing ∪ batch)``: the result does not depend on how files are grouped into
batches, and merging the same batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import messages as msg

LATEST_KEY = ["vid", "uid"]
REGISTRY_KEY = ["vid"]


def value_reports(lines: DataFrame) -> DataFrame:
    """Setting reports (one per data element of ``/ro/values`` messages) of raw inbox lines."""
    parsed = msg.with_instant(msg.with_message(lines, ["vid", "resource", "evt_date_time"]))
    return msg.latest_value_reports(parsed)


def merge_latest_values(table: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upsert the reports of a batch of inbox lines into the latest-values table.

    The table keeps its ordering columns (evt_time, landed_at, file_name, line_no, pos) so that
    later merges resolve ties exactly as one run over all lines would.
    """
    reports = value_reports(lines).select("vid", "uid", "value", *msg.LATEST_ORDER)
    if table is not None:
        reports = table.select(*reports.columns).unionByName(reports)
    return msg.latest_per_setting(reports)


def registry_candidates(lines: DataFrame) -> DataFrame:
    parsed = msg.with_instant(msg.with_message(lines, ["vid", "resource", "evt_date_time", "ro_name"]))
    return msg.registry_rows(parsed)


def merge_registry(table: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upsert a batch of inbox lines into the appliance registry keyed by vid."""
    rows = msg.latest_per_appliance(registry_candidates(lines))
    if table is not None:
        rows = table.select(*rows.columns).unionByName(rows)
        rows = msg.latest_per_appliance(rows)
    return rows


class KeyedTable:
    """A keyed table in a folder, kept up to date batch by batch.

    Rows are dealt by key to ``parts`` partitions. An upsert reads and rewrites only the partitions
    of its keys. ``upsert(current, batch)`` returns what a batch makes of the current rows (None at first). The new
    partitions are written beside the table under the batch's number before they take the place of the old
    ones, so a batch that failed half-way or comes again ends in the same table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 upsert: Callable[[DataFrame | None, DataFrame], DataFrame], parts: int = 64):
        self.spark, self.keys, self.upsert, self.parts = spark, keys, upsert, parts
        self.table, self.staged = f"{path.rstrip('/')}/table", f"{path.rstrip('/')}/staged"

    def _exists(self, path: str) -> bool:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(target)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upserts a batch; has the signature of a ``foreachBatch`` function."""
        staged = f"{self.staged}/batch={batch_id:010d}"
        if not self._exists(f"{staged}/_SUCCESS"):
            part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
            rows = self.upsert(None, batch).withColumn("part", part).persist()
            current = None
            if self._exists(self.table):
                touched = [r.part for r in rows.select("part").distinct().collect()]  # at most ``parts``
                current = self.spark.read.parquet(self.table).where(F.col("part").isin(touched)).drop("part")
            merged = rows if current is None else self.upsert(current, batch).withColumn("part", part)
            merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(staged)
            rows.unpersist()
        (self.spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(self.table))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table).drop("part")
