"""Running a streaming job over a bounded input, with checkpoints and an end-of-input flush.

Every keyed job unions its event stream with a *control* stream read from a folder owned by the run.
To close all state at the end of the input, a marker row (NULL key, far-future event time) is written to
the control folder: it lifts the watermark past every timer. Jobs on the event clock need one marker
(``close_keys``); the wall-clock job needs time to pass between two of them (``flush``). State functions ignore
the NULL key. All paths live under one run folder, so a run that is called again with it resumes from its
committed offsets and state.
"""

from __future__ import annotations

import re
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

END_OF_INPUT = datetime(2200, 1, 1)
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def make_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def nullable(schema: StructType) -> StructType:
    """The same columns with every top-level field nullable (marker rows are mostly NULL)."""
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


class StreamRun:
    """Folders of one streaming run: ``checkpoint``, ``control`` and ``out``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.control = f"{self.root}/control"
        self.out = f"{self.root}/out"
        make_folder(spark, self.control)
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS)  # typed state needs it
        from eventide.session import ship_package
        ship_package(spark)

    def control_stream(self, schema: StructType) -> DataFrame:
        """Marker rows of the run, one file per micro-batch."""
        return (self.spark.readStream.schema(nullable(schema)).option("maxFilesPerTrigger", 1)
                .parquet(self.control))

    def run(self, writer_fn, drain: bool = False, timeout_s: float | None = None) -> StreamingQuery:
        """Start the writer from ``writer_fn()`` and return once all available input is processed.

        Stateless jobs use an ``availableNow`` trigger and stop by themselves. Jobs with
        processing-time timers (``drain=True``) keep scheduling batches for their timers, so they
        run on a short processing-time trigger and are stopped once every source is caught up.
        """
        if not drain:
            query = writer_fn().trigger(availableNow=True).start()
            if query.awaitTermination(timeout_s) is False:
                query.stop()
                raise TimeoutError(f"stream under {self.root} did not finish in {timeout_s}s")
            _raise_failure(query)
            return query
        query = writer_fn().trigger(processingTime=DRAIN_TRIGGER).start()
        try:
            _await_caught_up(query, timeout_s)
        finally:
            query.stop()
        _raise_failure(query)
        return query

    def close_keys(self, writer_fn, schema: StructType, time_col: str) -> StreamingQuery:
        """Marks the end of the input and closes every open key; what arrives later is late."""
        self.mark(schema, time_col)
        return self.run(writer_fn)

    def mark(self, schema: StructType, time_col: str) -> None:
        """Writes one end-of-input marker."""
        schema = nullable(schema)
        row = tuple(END_OF_INPUT if f.name == time_col else None for f in schema.fields)
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(self.control)

    def flush(self, writer_fn, schema: StructType, time_col: str, pause_s: float = 0.0,
              timeout_s: float | None = None) -> StreamingQuery:
        """Close every open key with two end-of-input markers.

        The first marker lifts the watermark past every timer; after ``pause_s`` (longer than the
        jobs' timer tick) the second one runs a batch in which every key's timer has expired.
        """
        query = writer_fn().trigger(processingTime=DRAIN_TRIGGER).start()
        try:
            read = _control_files(_await_caught_up(query, timeout_s), self.control)
            for _ in range(2):
                self.mark(schema, time_col)
                read += 1
                _await(query, lambda p: _control_files(p, self.control) >= read, timeout_s)
                time.sleep(pause_s)
            _await_caught_up(query, timeout_s, read, self.control)
        finally:
            query.stop()
        _raise_failure(query)
        return query


DRAIN_TRIGGER = "200 milliseconds"


def _raise_failure(query: StreamingQuery) -> None:
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _control_files(progress: dict, control: str) -> int:
    """How many control files the query had read when it reported ``progress``."""
    for source in progress["sources"]:
        if control.split(":")[-1] in source["description"]:
            end = re.search(r"logOffset\D+(\d+)", str(source["endOffset"]))
            return int(end[1]) + 1 if end else 0
    return 0


def _await(query: StreamingQuery, done, timeout_s: float | None) -> dict:
    """The first reported progress that ``done`` accepts."""
    deadline = None if timeout_s is None else time.time() + timeout_s
    while deadline is None or time.time() < deadline:
        _raise_failure(query)
        for progress in query.recentProgress:
            if done(progress):
                return progress
        time.sleep(0.2)
    raise TimeoutError("the stream did not get there in time")


def _await_caught_up(query: StreamingQuery, timeout_s: float | None, read: int = 0, control: str = "") -> dict:
    """Waits for a report without new rows after ``read`` control files.

    File sources read every file that is there when a batch is planned, so such a report shows that
    all landed input is consumed. Batch ids say nothing: an idle trigger reports the id of the next batch.
    """
    return _await(query, lambda p: p["numInputRows"] == 0 and (not read or _control_files(p, control) >= read), timeout_s)


def batch_folders_sink(out: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder ``batch=<id>``.

    Overwriting by batch id makes a replayed batch replace its own output: no loss, no repeats.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch={batch_id:010d}")
    return write


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """All rows written by ``batch_folders_sink`` (without the batch column)."""
    return spark.read.parquet(out).drop("batch")


def read_latest_batch(spark: SparkSession, out: str) -> DataFrame:
    """The rows of the newest batch written by ``batch_folders_sink`` (complete-mode output)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(out)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                   if st.getPath().getName().startswith("batch="))
    return spark.read.parquet(f"{out}/{names[-1]}")
