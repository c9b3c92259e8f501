"""A keyed, partitioned table with a commit log, kept as plain Parquet.

Every commit appends its rows under ``_commit=<n>/<partition column>=<value>``. A row's identity
is (partition value, record key). Within one commit the row with the greatest ordering tuple wins;
across commits the later commit wins. All reads are answered from the log:

- snapshot: the latest version of every identity;
- incremental: identities written after a commit, in their latest version;
- point in time: the table as of a commit range ``(begin, end]``.

Reads reduce with ``max_by`` per identity (partial aggregation before the shuffle), and commit
bounds prune whole ``_commit`` folders. User filters go on the result, after the latest version
is chosen, so an old version can never reappear through a filter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "_commit"
FOLDER = "_folder"


@dataclass
class TableSpec:
    key: str = "uuid"
    partition: str = "partitionpath"
    order: list[str] = field(default_factory=lambda: ["ts", "fare", "rider", "driver"])
    #: What decides between versions of several commits.
    latest: list[str] = field(default_factory=lambda: [COMMIT])


def resolve_commit(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per identity within a single write: the greatest ordering tuple (NULLs lowest)."""
    payload = F.struct(*[F.col(c) for c in rows.columns])
    return (rows.groupBy(spec.partition, spec.key)
            .agg(F.max_by(payload, F.struct(*spec.order)).alias("_w"))
            .select("_w.*"))


class VersionedTable:
    """Commit log of a keyed table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec or TableSpec()

    def _write(self, rows: DataFrame, commit: int, mode: str) -> None:
        # folders carry a copy of the partition text: read back from a folder name, 007 would be 7
        (resolve_commit(rows, self.spec).withColumn(COMMIT, F.lit(commit))
         .withColumn(FOLDER, F.col(self.spec.partition))
         .write.mode(mode).partitionBy(COMMIT, FOLDER).parquet(self.path))

    def initial_load(self, rows: DataFrame, commit: int = 1) -> None:
        """Replace any existing table with one commit holding ``rows``."""
        self._write(rows, commit, "overwrite")

    def commits(self) -> list[int]:
        """Commit ids in the log, ascending (read from the folder names only)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(hpath)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(COMMIT + "="))

    def upsert(self, rows: DataFrame, commit: int | None = None) -> int:
        """Append ``rows`` as the next commit; returns its id."""
        known = self.commits()
        commit = commit if commit is not None else (known[-1] + 1 if known else 1)
        self._write(rows, commit, "append")
        return commit

    def replace_commit(self, rows: DataFrame, commit: int) -> None:
        """Write ``rows`` as one commit in place of an earlier try at it, so a repeat changes nothing."""
        (resolve_commit(rows, self.spec).withColumn(FOLDER, F.col(self.spec.partition))
         .write.mode("overwrite").partitionBy(FOLDER).parquet(f"{self.path}/{COMMIT}={commit}"))

    def log(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(FOLDER)

    def read(self, begin: int | None = None, end: int | None = None) -> DataFrame:
        """Latest version per identity among commits in ``(begin, end]`` (open bounds when None)."""
        log = self.log()
        if begin is not None:
            log = log.where(F.col(COMMIT) > F.lit(begin))
        if end is not None:
            log = log.where(F.col(COMMIT) <= F.lit(end))
        payload = F.struct(*[F.col(c) for c in log.columns])
        return (log.groupBy(self.spec.partition, self.spec.key)
                .agg(F.max_by(payload, F.struct(*self.spec.latest)).alias("_w"))
                .select("_w.*"))

    def commit_list(self, limit: int = 50) -> DataFrame:
        """The first ``limit`` commits of the log, ascending, with the identities each wrote."""
        return (self.log().groupBy(F.col(COMMIT).cast("int").alias("commit"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .orderBy("commit").limit(limit))


TRIP_COLUMNS = ["commit", "record_key", "partition_path", "ts", "rider", "driver", "fare",
                "begin_lon", "begin_lat", "end_lon", "end_lat"]


def trip_view(rows: DataFrame) -> DataFrame:
    """Trip rows with commit metadata named for readers."""
    return rows.select(F.col(COMMIT).cast("int").alias("commit"), F.col("uuid").alias("record_key"),
                       F.col("partitionpath").alias("partition_path"), "ts", "rider", "driver",
                       "fare", "begin_lon", "begin_lat", "end_lon", "end_lat")


def fares_over(snapshot: DataFrame, limit: float = 20.0) -> DataFrame:
    """Current trips with a fare strictly above ``limit`` (NULL fares dropped)."""
    return (snapshot.where(F.col("fare") > F.lit(limit))
            .select("partition_path", "record_key", "commit", "fare", "begin_lon", "begin_lat", "ts"))


def partition_totals(snapshot: DataFrame) -> DataFrame:
    """Per partition path: trips, fare sum and mean over non-NULL fares, NULL fares."""
    return (snapshot.groupBy("partition_path")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_sum"),
                 F.avg("fare").alias("fare_avg"),
                 F.count(F.when(F.col("fare").isNull(), 1)).alias("null_fares")))
