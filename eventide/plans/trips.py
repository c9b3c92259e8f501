"""Jobs over the versioned trip table built from ``trip_writes`` (one commit per write_no).

The table is written under a new folder in the shared checkpoint area for every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import versioned as vt
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def build_table(spark: SparkSession, tables_dir: str, upto: int | None = None) -> vt.VersionedTable:
    """Create the trip table from write 1, then upsert every later write in ascending order."""
    writes = read_table(spark, tables_dir, "trip_writes")
    numbers = [r[0] for r in writes.select("write_no").distinct().orderBy("write_no").collect()]
    table = vt.VersionedTable(spark, scratch_path(spark, "trips"))
    rows = lambda n: writes.where(F.col("write_no") == n).drop("write_no")
    for i, n in enumerate(numbers):
        if upto is not None and n > upto:
            break
        if i == 0:
            table.initial_load(rows(n), commit=n)
        else:
            table.upsert(rows(n), commit=n)
    return table


def trip_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table right after the initial load of write 1."""
    return vt.trip_view(build_table(spark, tables_dir, upto=1).read())


def trip_upsert_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot after every write."""
    return vt.trip_view(build_table(spark, tables_dir).read())


def trip_commit_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits with the number of rows each one wrote."""
    return build_table(spark, tables_dir).commit_list()


def _second_to_last(table: vt.VersionedTable) -> int:
    commits = [r["commit"] for r in table.commit_list().collect()]
    return commits[-2] if len(commits) >= 2 else 0


def trip_changes_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of trips changed after the second-to-last commit."""
    table = build_table(spark, tables_dir)
    return vt.trip_view(table.read(begin=_second_to_last(table)))


def trip_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as of the second-to-last commit."""
    table = build_table(spark, tables_dir)
    return vt.trip_view(table.read(begin=0, end=_second_to_last(table)))


def trip_fares_over_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips with a fare above 20."""
    return vt.fares_over(trip_upsert_snapshot(spark, tables_dir), 20.0)


def trip_partition_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and fare totals per partition path of the current snapshot."""
    return vt.partition_totals(trip_upsert_snapshot(spark, tables_dir))
