"""Jobs over the device-message inbox (table ``device_lines``: file_name, line_no, value, landed_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import appliance, drift, history
from eventide.operators import messages as msg
from eventide.operators import validation as val
from eventide.session import scratch_path
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import StreamRun

SESSION_ID = 3004512619
PAYLOAD_UID = "Appl.Option.RemainingTime"
PAYLOAD_LIMIT = 1000
CLASSIFY_TYPES = ["/ro/values", "/ro/descriptionChange"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_lines")


def _summary(spark, tables_dir) -> DataFrame:
    return msg.summary(_lines(spark, tables_dir))


def _project(df: DataFrame) -> DataFrame:
    return df.select(*msg.SUMMARY)


def read_device_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbox line with the full declared device schema; ``corrupt`` marks unreadable lines."""
    return msg.read_messages(_lines(spark, tables_dir))


def narrow_device_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbox line on the narrow view: routing envelope, ids, resource and (uid, value) pairs."""
    return msg.narrow_view(_lines(spark, tables_dir))


def messages_with_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that carry a connection session id."""
    return _project(msg.with_session(_summary(spark, tables_dir)))


def session_messages(spark: SparkSession, tables_dir: str, sid: int = SESSION_ID) -> DataFrame:
    """Messages of one connection session."""
    return _project(msg.in_session(_summary(spark, tables_dir), sid))


def payload_over_limit(spark: SparkSession, tables_dir: str, uid: str = PAYLOAD_UID,
                       limit: int = PAYLOAD_LIMIT) -> DataFrame:
    """Messages with a data element ``uid`` whose integer value is above ``limit``."""
    return _project(_summary(spark, tables_dir).where(msg.payload_above(uid, limit)))


def inbox_session_payload_filter(spark: SparkSession, tables_dir: str, sid: int = SESSION_ID,
                                 uid: str = PAYLOAD_UID, limit: int = PAYLOAD_LIMIT) -> DataFrame:
    """Messages of one session reporting a remaining program time above a limit."""
    return _project(msg.in_session(_summary(spark, tables_dir), sid)
                    .where(msg.payload_above(uid, limit)))


def profile_filter(spark: SparkSession, tables_dir: str, text: str = "HA") -> DataFrame:
    """Messages whose profile contains a substring."""
    return _project(_summary(spark, tables_dir).where(msg.profile_contains(text)))


def mean_msgid_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message count and mean message id per resource over the whole inbox."""
    return msg.mean_msgid_by_resource(_summary(spark, tables_dir))


def message_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session id and message id of every line."""
    return _summary(spark, tables_dir).select("file_name", "line_no", "sid", "msg_id")


def inbox_type_classification(spark: SparkSession, tables_dir: str,
                              types: list[str] | None = None) -> DataFrame:
    """Listed, undefined or error label per line."""
    return msg.classify_types(_lines(spark, tables_dir), types or CLASSIFY_TYPES)


def inbox_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation result, routing keys and value of every line."""
    return val.validate_messages(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "valid", "errors", "ro_profil", "resource", "value")


def dedupe_inbox_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message key: the first landed copy and the number of copies."""
    return msg.dedupe(msg.with_message(_lines(spark, tables_dir), ["message_key", "corrupt"]))


def inbox_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: readable, unparsed and late messages and the largest lag in seconds."""
    return msg.arrival_lag(msg.with_message(_lines(spark, tables_dir),
                                            ["evt_date_time", "corrupt"]))


def device_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per appliance session: messages, first and last event time, distinct resources."""
    return msg.session_activity(msg.with_message(
        _lines(spark, tables_dir), ["vid", "sid", "resource", "evt_date_time"]))


def resource_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per landing day, resource and profile."""
    return msg.daily_counts(msg.with_message(_lines(spark, tables_dir),
                                             ["resource", "ro_profil", "corrupt"]))


def approx_active_appliances_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct appliances per landing day."""
    return msg.approx_active_per_day(msg.with_message(_lines(spark, tables_dir), ["vid", "corrupt"]))


def _keyed_table(spark: SparkSession, tables_dir: str, name: str, keys: list[str], upsert, run_dir: str | None) -> DataFrame:
    """Merges the inbox files that landed since the last call with ``run_dir`` into a keyed table, and reads it."""
    run = StreamRun(spark, run_dir or scratch_path(spark, name))
    table = appliance.KeyedTable(spark, run.out, keys, upsert)

    def start():
        lines = stream_table(spark, tables_dir, "device_lines")
        return lines.writeStream.foreachBatch(table.merge).option("checkpointLocation", run.checkpoint)
    run.run(start)
    return table.read()


def appliance_latest_values(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Latest reported value of each appliance setting, from a table that each batch of inbox files is merged into."""
    table = _keyed_table(spark, tables_dir, "latest-values", appliance.LATEST_KEY, appliance.merge_latest_values, run_dir)
    return table.select("vid", "uid", "value", "evt_time")


def appliance_registry(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One registry row per appliance from its latest device information message, kept like the latest values."""
    table = _keyed_table(spark, tables_dir, "registry", appliance.REGISTRY_KEY, appliance.merge_registry, run_dir)
    return table.select(*msg.REGISTRY_COLUMNS)


def appliance_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value each appliance setting held from when to when."""
    return history.value_periods(_lines(spark, tables_dir))


def firmware_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of messages with an error code per software version of the fleet."""
    return history.version_error_rates(_lines(spark, tables_dir))


def inbox_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types found in the inbox, next to the declared schema."""
    return drift.schema_drift(_lines(spark, tables_dir))


def golden_outbox_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose counts differ between the outbox and the expected folder."""
    from eventide.operators.compare import line_diff
    golden = read_table(spark, tables_dir, "golden_lines")
    return line_diff(golden.where(F.col("folder") == "outbox"), golden.where(F.col("folder") == "expect"))


def inbox_fanout_by_type(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every raw line to the folder of its resource (``_unrouted`` when it has none) and
    return the number of lines per folder, read back from what was written."""
    from eventide.sources.sinks import read_fanout, write_fanout
    out_dir = out_dir or scratch_path(spark, "fanout")
    parsed = msg.parse_lines(_lines(spark, tables_dir))
    write_fanout(parsed.select(msg.route_folder(parsed).alias("resource"), "value"), out_dir)
    return read_fanout(spark, out_dir).groupBy("resource").agg(F.count(F.lit(1)).alias("lines"))
