"""Streaming jobs over the input tables, run to the end of the input and read back.

Each job reads its table's files as a stream, keeps its checkpoint, state, control folder and output
under a run folder, and returns what the sink wrote. Called again with the same ``run_dir``, a job goes on
where it stopped; without one it gets a new folder in the shared checkpoint area. Results of keyed jobs
equal those of their batch twins, also for rows that arrive very late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timex import plus_seconds
from eventide.operators import enrichment as enr
from eventide.operators import keyed
from eventide.operators import messages as msg
from eventide.operators import validation as val
from eventide.operators import versioned as vt
from eventide.operators.messages import DEFAULT_TYPES
from eventide.plans.device import SESSION_ID
from eventide.plans.shopper import networks
from eventide.plans.stages import save_and_reload_splitter
from eventide.session import scratch_path
from eventide.sources.inbox import inbox_lines
from eventide.sources.tables import read_table, stream_table
from eventide.streaming import jobs
from eventide.streaming.repair import with_late_rows
from eventide.streaming.runner import (StreamRun, batch_folders_sink, make_folder, read_batches,
                                       read_latest_batch)

ENRICH_COLUMNS = ["partition", "offset", "out_topic", "error", "country_code", "city", "value"]


def _enrich_stream(spark: SparkSession, tables_dir: str, mode: str, name: str, run_dir: str | None) -> DataFrame:
    run = StreamRun(spark, run_dir or scratch_path(spark, name))
    nets = networks(spark, tables_dir)  # worked out once, reused by every micro-batch

    def write(records: DataFrame, batch_id: int) -> None:
        records.persist()  # addresses are looked up before the records join them
        (enr.enrich(records, nets, mode).select("key", "timestamp", *ENRICH_COLUMNS).write.mode("overwrite")
         .partitionBy("out_topic").parquet(f"{run.out}/batch={batch_id:010d}"))
        records.unpersist()

    def start():
        records = stream_table(spark, tables_dir, "shopper_events")
        return records.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    run.run(start)
    return spark.read.parquet(run.out).select(*ENRICH_COLUMNS)


def shopper_enrich_typed_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Typed enrichment of the shopper topic, routed into one folder per outcome topic."""
    return _enrich_stream(spark, tables_dir, "typed", "enrich-typed", run_dir)


def shopper_enrich_open_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Open enrichment of the shopper topic, routed into one folder per outcome topic."""
    return _enrich_stream(spark, tables_dir, "open", "enrich-open", run_dir)


def bad_event_recovery(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rejected shopper events, given the last known location of their shopper where there is one.

    They are read from the topic folders of the open enrichment and written, with their keys, to the folders
    of the topics they now belong to.
    """
    run = run_dir or scratch_path(spark, "recovery")
    shopper_enrich_open_stream(spark, tables_dir, f"{run}/enriched")
    out = f"{run}/recovered"
    enr.recover(spark.read.parquet(f"{run}/enriched/out")).write.mode("overwrite").partitionBy("out_topic").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "error", "out_topic", "country_code", "city", "value")


def geo_enrich_file_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Open enrichment of shopper events landing as files, one output folder per topic."""
    return _enrich_stream(spark, tables_dir, "open", "enrich-files", run_dir)


def inbox_split(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Messages of the chosen types, streamed through the saved and reloaded splitter stage."""
    run = StreamRun(spark, run_dir or scratch_path(spark, "inbox-split"))
    static = msg.drop_parse(msg.summary(read_table(spark, tables_dir, "device_lines")))
    model = save_and_reload_splitter(spark, static)

    def start():
        messages = msg.drop_parse(msg.summary(stream_table(spark, tables_dir, "device_lines")))
        out = model.transform(messages).select(*msg.SUMMARY)
        return (out.writeStream.format("parquet").option("path", run.out)
                .option("checkpointLocation", run.checkpoint))
    run.run(start)
    return spark.read.parquet(run.out).select(*msg.SUMMARY)


def inbox_mean_msgid_stream(spark: SparkSession, tables_dir: str, sid: int = SESSION_ID,
                            run_dir: str | None = None) -> DataFrame:
    """Running message count and mean message id per resource of one session (complete mode)."""
    run = StreamRun(spark, run_dir or scratch_path(spark, "inbox-means"))

    def start():
        lines = stream_table(spark, tables_dir, "device_lines")
        kept = msg.in_session(msg.with_message(lines, ["sid", "msg_id", "resource", "corrupt"],
                                               keep=[]), sid)
        means = kept.groupBy("resource").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg("msg_id").alias("mean_msg_id"))
        return (means.writeStream.outputMode("complete").foreachBatch(batch_folders_sink(run.out))
                .option("checkpointLocation", run.checkpoint))
    run.run(start)
    return read_latest_batch(spark, run.out)


def inbox_validation_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Validate landing lines; valid ones to an accepted folder by resource, others quarantined."""
    run = StreamRun(spark, run_dir or scratch_path(spark, "inbox-validation"))
    make_folder(spark, run.out)
    cols = ["file_name", "line_no", "valid", "errors", "ro_profil", "resource"]

    def write(df: DataFrame, batch_id: int) -> None:
        # One pass over the lines writes both folders. A batch that is run again replaces its own files alone.
        routed = df.select(*cols, F.when(F.col("valid"), F.col("value")).alias("value"),
                           F.when(~F.col("valid"), F.col("raw")).alias("raw"),
                           F.when(F.col("valid"), "accepted").otherwise("quarantine").alias("outcome"),
                           F.lit(batch_id).alias("batch"), F.col("resource").alias("folder"))
        (routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("outcome", "batch", "folder").parquet(run.out))

    def start():
        checked = val.validate_messages(stream_table(spark, tables_dir, "device_lines"))
        return checked.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    run.run(start)
    # a declared schema, since no lines may have landed
    schema = val.validate_messages(read_table(spark, tables_dir, "device_lines")).select(*cols).schema
    return spark.read.schema(schema).parquet(run.out).select(*cols)


def inbox_folder_split(spark: SparkSession, inbox_dir: str, types: list[str] | None = None,
                       run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Copy messages of the wanted types from a folder of JSON-lines files to an outbox, as files land.

    Returns an account of every file: its lines, those kept, other readable ones and unreadable ones.
    The outbox is the folder ``out/outbox`` of the run.
    """
    run = StreamRun(spark, run_dir or scratch_path(spark, "folder-split"))
    make_folder(spark, f"{run.out}/counts")
    wanted = DEFAULT_TYPES if types is None else types

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        df.where("label = 'kept'").select("value").write.mode("overwrite").text(f"{run.out}/outbox/batch={batch_id:010d}")
        counts = [F.count(F.when(F.col("label") == x, 1)).alias(x) for x in ("kept", "other", "unreadable")]
        (df.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *counts)
         .write.mode("overwrite").parquet(f"{run.out}/counts/batch={batch_id:010d}"))
        df.unpersist()

    def start():
        parsed = msg.parse_lines(inbox_lines(spark, inbox_dir, stream=True, max_files=max_files))
        listed = F.coalesce(msg.route_folder(parsed).isin(*wanted), F.lit(False))
        label = F.when(F.col("_v").isNull(), "unreadable").when(listed, "kept").otherwise("other")
        return (parsed.select("file_name", "value", label.alias("label")).writeStream.foreachBatch(write)
                .option("checkpointLocation", run.checkpoint))
    run.run(start)
    return spark.read.schema("file_name string, lines long, kept long, other long, unreadable long").parquet(
        f"{run.out}/counts").drop("batch")


TRIP_ORDER = ["write_no", "ts", "fare", "rider", "driver", "begin_lon", "begin_lat", "end_lon", "end_lat"]


def trip_writes_as_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """The trip table after upserting writes that arrive in any order, cut into any batches."""
    run = StreamRun(spark, run_dir or scratch_path(spark, "trip-stream"))
    table = vt.VersionedTable(spark, run.out, vt.TableSpec(order=TRIP_ORDER, latest=TRIP_ORDER))

    def start():
        writes = stream_table(spark, tables_dir, "trip_writes", max_files)
        return writes.writeStream.foreachBatch(table.replace_commit).option("checkpointLocation", run.checkpoint)
    run.run(start)
    return vt.trip_view(table.read().withColumn(vt.COMMIT, F.col("write_no")))


def _keyed_run(spark: SparkSession, tables_dir: str, name: str, table: str, decode: Callable[[DataFrame], DataFrame],
               job: Callable[[DataFrame], DataFrame], ts: str, run_dir: str | None, close: bool) -> tuple[DataFrame, DataFrame]:
    """Runs a keyed job over what has landed of a table; returns its results and its late rows so far.

    Offsets and keyed state stay in ``run_dir``, so that the next call goes on from there. ``close`` ends
    the input and closes every key; rows that land afterwards are late.
    """
    run = StreamRun(spark, run_dir or scratch_path(spark, name))
    schema = decode(read_table(spark, tables_dir, table)).schema
    found = {}

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        for part, rows in (("results", df.where("late_at is null").drop("late_at")), ("late", df.where("late_at is not null"))):
            rows.write.mode("overwrite").parquet(f"{run.out}/{part}/batch={batch_id:010d}")
        df.unpersist()

    def start():
        out = job(decode(stream_table(spark, tables_dir, table)).unionByName(run.control_stream(schema)))
        found["schema"] = out.schema
        return out.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", run.checkpoint)

    run.run(start)
    if close:
        run.close_keys(start, schema, ts)
    results, late = (spark.read.schema(found["schema"]).parquet(f"{run.out}/{part}") for part in ("results", "late"))
    return results.drop("late_at", "batch"), late


def _alert_json():
    return F.to_json(F.struct("event", F.col("shopper_id").alias("shopperId"), "items",
                              F.col("alert_time").alias("timestamp")))


def abandoned_carts_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, close: bool = True) -> DataFrame:
    """Abandoned-cart alerts published as JSON, event clock, closed at the end of input."""
    job = lambda e: jobs.cart_alerts(e).withColumn("value", _alert_json())
    found, late = _keyed_run(spark, tables_dir, "carts-stream", "cart_events", keyed.decode_cart_events, job, "event_time", run_dir, close)
    found = found.drop("value")
    if late.isEmpty():
        return found
    events = keyed.decode_cart_events(read_table(spark, tables_dir, "cart_events"))
    late = late.select("shopper_id", F.col("late_at").alias("event_time"))
    return with_late_rows(found, late, events, "shopper_id", "event_time", ["partition", "offset"], 10.0,
                          plus_seconds(F.col("alert_time"), -10.0), keyed.abandoned_carts)


def abandoned_carts_processing_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cart job on the wall clock: alerts after ten idle seconds of processing time."""
    run = StreamRun(spark, scratch_path(spark, "carts-wall-clock"))
    events = lambda: keyed.decode_cart_events(stream_table(spark, tables_dir, "cart_events"))
    schema = events().schema

    def start():
        out = jobs.cart_alerts_wall_clock(events().unionByName(run.control_stream(schema))).withColumn("value", _alert_json())
        return (out.writeStream.outputMode("update").foreachBatch(batch_folders_sink(run.out))
                .option("checkpointLocation", run.checkpoint))
    run.run(start, drain=True)
    run.flush(start, schema, "event_time", pause_s=11.0)
    return read_batches(spark, run.out).select("shopper_id", "alert_time", "event", "items")


def user_presence_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, close: bool = True) -> DataFrame:
    """Presence status changes published as JSON {userId, active}."""
    value = F.to_json(F.struct(F.col("user_id").alias("userId"), "active"))
    job = lambda e: jobs.presence_changes(e).withColumn("value", value)
    found, late = _keyed_run(spark, tables_dir, "presence-stream", "user_actions", keyed.decode_user_actions, job, "timestamp", run_dir, close)
    found = found.drop("value")
    if late.isEmpty():
        return found
    events = keyed.decode_user_actions(read_table(spark, tables_dir, "user_actions"))
    seen = F.when(F.col("active"), F.col("at")).otherwise(plus_seconds(F.col("at"), -130.0))
    return with_late_rows(found, late.select("user_id", F.col("late_at").alias("timestamp")), events, "user_id", "timestamp",
                          ["partition", "offset"], 130.0, seen, keyed.presence)


def _word_run(spark, tables_dir, name, run_dir, close):
    return _keyed_run(spark, tables_dir, name, "socket_lines", keyed.word_events, jobs.word_sessions, "timestamp", run_dir, close)


def socket_sessions_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, close: bool = True) -> DataFrame:
    """Final (expired) per-word sessions of the streamed socket lines."""
    found, late = _word_run(spark, tables_dir, "sessions-stream", run_dir, close)
    found = found.where("expired")
    if late.isEmpty():
        return found
    events = keyed.word_events(read_table(spark, tables_dir, "socket_lines")).withColumnRenamed("word", "id")
    return with_late_rows(found, late.select("id", F.col("late_at").alias("timestamp")), events, "id", "timestamp", [], 10.0,
                          F.col("start_time"), lambda e: keyed.sessions(e, key="id"))


def session_updates_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, close: bool = True) -> DataFrame:
    """Running per-word session updates, one per word and micro-batch with its events."""
    return _word_run(spark, tables_dir, "session-updates", run_dir, close)[0].where("not expired")


def _station_run(spark, tables_dir, name, job, gap_seconds, compute, run_dir, close):
    found, late = _keyed_run(spark, tables_dir, name, "sensor_readings", lambda df: df, job, "timestamp", run_dir, close)
    if late.isEmpty():
        return found
    readings = read_table(spark, tables_dir, "sensor_readings").where("pressure is not null and temp is not null")
    late = late.select("station_id", F.col("late_at").alias("timestamp"))
    return with_late_rows(found, late, readings.withColumnRenamed("stationId", "station_id"), "station_id", "timestamp",
                          keyed.READING_ORDER, gap_seconds, F.col("start_time"),
                          lambda e: compute(e.withColumnRenamed("station_id", "stationId")))


def station_count_window_stream(spark: SparkSession, tables_dir: str, keep: str = "last", run_dir: str | None = None,
                                close: bool = True) -> DataFrame:
    """Count-window means of streamed readings with a 2-minute watermark."""
    return _station_run(spark, tables_dir, f"stations-{keep}", lambda e: jobs.count_windows(e, keep=keep), 30.0,
                        lambda e: keyed.count_window_means(e, keep=keep), run_dir, close)


def station_warmup_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, close: bool = True) -> DataFrame:
    """Warm-up means of streamed readings, one row per reading."""
    return _station_run(spark, tables_dir, "stations-warmup", jobs.warmup, None, keyed.warmup_means, run_dir, close)
