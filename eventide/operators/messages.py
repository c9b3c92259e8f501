"""Device messages from the inbox: reading, narrowing, filtering, classifying and summarising.

Every line is parsed once into a Variant (``functions.jsonx``); the typed fields are then read
from it with the package's string/long field rules. Lines that are not one JSON object read as
all-NULL messages and carry ``corrupt = true``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonx
from eventide.functions.timex import parse_event_instant, utc_date

# Envelope keys in wire spelling, with their column names.
ENVELOPE = [("VID", "vid"), ("messageKey", "message_key"), ("DocFormat", "doc_format"),
            ("TenantID", "tenant_id"), ("ROProfil", "ro_profil"), ("ROName", "ro_name"),
            ("Increment", "increment"), ("Jobname", "jobname"), ("EvtDateTime", "evt_date_time"),
            ("TransID", "trans_id"), ("MessageType", "message_type")]
DOCUMENT_KEYS = ["sID", "msgID", "resource", "version", "action", "code", "data"]
DOC_LONGS = [("sID", "sid"), ("msgID", "msg_id"), ("version", "version"), ("code", "code")]
DOC_STRINGS = [("resource", "resource"), ("action", "action")]
# Columns of the common per-message summary used by the filter jobs.
SUMMARY = ["file_name", "line_no", "vid", "message_key", "ro_profil", "evt_date_time", "sid",
           "msg_id", "resource", "n_data"]
# Message types kept by the example splitter.
DEFAULT_TYPES = ["/ro/values", "/ci/info", "/ci/services"]


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_v`` (the line as a Variant, NULL unless one JSON object), ``_env`` (envelope
    sub-values), ``_doc`` (Document sub-values, NULL unless an object) and ``_data`` (the
    Document.data elements, NULL unless an array)."""
    env_keys = [k for k, _ in ENVELOPE] + ["Document"]
    return (lines
            .withColumn("_v", jsonx.parse_object(F.col(value)))
            .withColumn("_env", jsonx.fields(F.col("_v"), env_keys))
            .withColumn("_doc", jsonx.fields(F.col("_env.Document"), DOCUMENT_KEYS))
            .withColumn("_data", jsonx.as_array(F.col("_doc.data"))))


def _envelope_columns() -> list[Column]:
    return [jsonx.as_text(F.col(f"_env.{k}")).alias(c) for k, c in ENVELOPE]


def message_columns(df: DataFrame) -> dict[str, Column]:
    """Typed message fields of a frame produced by ``parse_lines``, by column name."""
    cols = {c: jsonx.as_text(F.col(f"_env.{k}")) for k, c in ENVELOPE}
    cols.update({c: jsonx.as_long(F.col(f"_doc.{k}")) for k, c in DOC_LONGS})
    cols.update({c: jsonx.as_text(F.col(f"_doc.{k}")) for k, c in DOC_STRINGS})
    cols["n_data"] = F.size(F.col("_data")).cast("int")
    cols["corrupt"] = F.col("_v").isNull()
    return cols


def with_message(lines: DataFrame, names: list[str], value: str = "value",
                 keep: list[str] | None = None) -> DataFrame:
    """Parse lines and project ``keep`` input columns followed by the named message fields.

    The frame also keeps ``_v``, ``_env``, ``_doc`` and ``_data`` for further rules; use
    ``drop_parse`` to remove them.
    """
    parsed = parse_lines(lines, value)
    cols = message_columns(parsed)
    keep = keep if keep is not None else [c for c in lines.columns if c != value]
    return parsed.select(*keep, *[cols[n].alias(n) for n in names if n not in keep],
                         "_v", "_env", "_doc", "_data")


def drop_parse(df: DataFrame) -> DataFrame:
    return df.drop("_v", "_env", "_doc", "_data")


def read_messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """All declared device fields as typed columns, plus ``corrupt``."""
    names = ([c for _, c in ENVELOPE] + ["sid", "msg_id", "version", "code", "resource", "action",
                                          "n_data", "corrupt"])
    return drop_parse(with_message(lines, names, value, keep=["file_name", "line_no"]))


def summary(lines: DataFrame, value: str = "value") -> DataFrame:
    """The common per-message projection: envelope routing keys, Document ids, resource, n_data.

    Keeps the parse columns so that filters can use the raw sub-values.
    """
    return with_message(lines, SUMMARY[2:] + ["corrupt"], value, keep=["file_name", "line_no"])


def narrow_view(lines: DataFrame, value: str = "value") -> DataFrame:
    """The narrow device view: five envelope fields, Document ids and resource, and ``data`` reduced
    to (uid, value) pairs read as string fields; a non-object element becomes a struct of NULLs."""
    df = with_message(lines, ["vid", "message_key", "ro_profil", "evt_date_time", "sid", "msg_id",
                              "resource"], value, keep=["file_name", "line_no"])

    def pair(e: Column) -> Column:
        kv = jsonx.fields(e, ["uid", "value"])
        return F.struct(jsonx.as_text(kv["uid"]).alias("uid"), jsonx.as_text(kv["value"]).alias("value"))

    return drop_parse(df.withColumn("data", F.transform(F.col("_data"), pair)))


def split_by_types(messages: DataFrame, types: list[str], resource: str = "resource") -> DataFrame:
    """Keep messages whose resource equals one of ``types`` exactly; an empty list keeps nothing."""
    if not types:
        return messages.where(F.lit(False))
    return messages.where(F.col(resource).isin(*types))


def in_session(messages: DataFrame, sid: int) -> DataFrame:
    """Messages of one connection session; a NULL session id never matches."""
    return messages.where(F.col("sid") == F.lit(sid).cast("bigint"))


def with_session(messages: DataFrame) -> DataFrame:
    """Messages carrying a session id (a long); unreadable lines and text ids are dropped."""
    return messages.where(F.col("sid").isNotNull())


def payload_above(uid: str, limit: int) -> Column:
    """True when one element of Document.data has ``uid`` and a 32-bit decimal integer value
    (optional sign, no spaces) strictly above ``limit``, in the same element. Works on a frame
    from ``parse_lines``."""
    def hit(e: Column) -> Column:
        kv = jsonx.fields(e, ["uid", "value"])
        text = jsonx.as_text(kv["value"])
        whole = jsonx.is_string(kv["value"]) | jsonx.vtype(kv["value"]).isin(*jsonx.INT_TYPES)
        number = F.when(whole & text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
        return (jsonx.as_text(kv["uid"]) == F.lit(uid)) & (number > F.lit(limit))
    return F.coalesce(F.exists(F.col("_data"), hit), F.lit(False))


def profile_contains(text: str) -> Column:
    """``ROProfil`` contains ``text`` (case counts); NULL never matches."""
    return F.coalesce(F.col("ro_profil").contains(text), F.lit(False))


def mean_msgid_by_resource(messages: DataFrame) -> DataFrame:
    """Readable messages per resource (NULL its own group): count and mean message id."""
    return (messages.where(~F.col("corrupt"))
            .groupBy("resource")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("msg_id").alias("mean_msg_id")))


def classify_types(lines: DataFrame, types: list[str], value: str = "value") -> DataFrame:
    """Label each line 'listed', 'undefined' or 'error' (not an object, or resource not a string)."""
    parsed = parse_lines(lines, value)
    res = F.col("_doc.resource")
    ok = jsonx.is_string(res)
    resource = F.when(ok, jsonx.as_text(res))
    listed = resource.isin(*types) if types else F.lit(False)
    label = F.when(~ok, F.lit("error")).when(listed, F.lit("listed")).otherwise(F.lit("undefined"))
    return parsed.select("file_name", "line_no", label.alias("label"), resource.alias("resource"))


def with_instant(messages: DataFrame) -> DataFrame:
    """Add ``evt_time``: ``evt_date_time`` read as an instant, NULL when not in an accepted form."""
    return messages.withColumn("evt_time", parse_event_instant(F.col("evt_date_time")))


def dedupe(messages: DataFrame) -> DataFrame:
    """One row per non-NULL message key: the earliest landed copy and the number of copies."""
    order = F.struct("landed_at", "file_name", "line_no")
    return (messages.where(F.col("message_key").isNotNull())
            .groupBy("message_key")
            .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("message_key", "first.file_name", "first.line_no", "first.landed_at", "copies"))


def arrival_lag(messages: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC landing day: readable messages, unparsed instants, late ones and the largest lag."""
    lag_s = (F.unix_micros("landed_at") - F.unix_micros("evt_time")) / F.lit(1e6)
    return (with_instant(messages.where(~F.col("corrupt")))
            .groupBy(utc_date(F.col("landed_at")).alias("landed_day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("evt_time").isNull(), 1)).alias("unparsed"),
                 F.count(F.when(lag_s > late_after_s, 1)).alias("late"),
                 F.max(lag_s).alias("max_lag_s")))


def session_activity(messages: DataFrame) -> DataFrame:
    """Per (vid, sid): message count, first and last event instant, distinct resources."""
    return (with_instant(messages.where(F.col("vid").isNotNull() & F.col("sid").isNotNull()))
            .groupBy("vid", "sid")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("evt_time").alias("first_evt"),
                 F.max("evt_time").alias("last_evt"),
                 F.count_distinct("resource").alias("resources")))


def daily_counts(messages: DataFrame) -> DataFrame:
    """Readable messages per UTC landing day, resource and profile (NULLs are groups)."""
    return (messages.where(~F.col("corrupt"))
            .groupBy(utc_date(F.col("landed_at")).alias("landed_day"), "resource", "ro_profil")
            .agg(F.count(F.lit(1)).alias("messages")))


def approx_active_per_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct appliances (VID) per UTC landing day, HyperLogLog++ with error ``rsd``."""
    return (messages.where(~F.col("corrupt") & F.col("vid").isNotNull())
            .groupBy(utc_date(F.col("landed_at")).alias("landed_day"))
            .agg(F.approx_count_distinct("vid", rsd).cast("double").alias("active")))


def latest_value_reports(parsed: DataFrame, *more: str) -> DataFrame:
    """Setting reports of ``/ro/values`` messages: one row per data element with uid and value.

    Input: ``with_message`` output with vid, resource, evt_time and the parse columns.
    Output: vid, uid, value, evt_time, the ordering columns landed_at, file_name, line_no, pos, and
    the input columns named in ``more``.
    """
    rows = parsed.where((F.col("resource") == "/ro/values") & F.col("vid").isNotNull()
                        & F.col("evt_time").isNotNull())
    pairs = F.transform(F.col("_data"), lambda e, i: F.struct(
        i.alias("pos"), jsonx.as_text(jsonx.fields(e, ["uid", "value"])["uid"]).alias("uid"),
        jsonx.as_text(jsonx.fields(e, ["uid", "value"])["value"]).alias("value")))
    return (rows.select("vid", "evt_time", "landed_at", "file_name", "line_no", *more,
                        F.explode(pairs).alias("r"))
            .where(F.col("r.uid").isNotNull() & F.col("r.value").isNotNull())
            .select("vid", F.col("r.uid").alias("uid"), F.col("r.value").alias("value"), "evt_time",
                    "landed_at", "file_name", "line_no", F.col("r.pos").alias("pos"), *more))


LATEST_ORDER = ["evt_time", "landed_at", "file_name", "line_no", "pos"]


def latest_per_setting(reports: DataFrame) -> DataFrame:
    """Keep the latest report per (vid, uid); the order is total, so reruns change nothing.

    ``max_by`` is a declarative aggregate: each task keeps one row per key before the shuffle,
    so a hot appliance costs no more shuffle than a quiet one.
    """
    order = F.struct(*LATEST_ORDER)
    return (reports.groupBy("vid", "uid")
            .agg(F.max_by(F.struct("value", *LATEST_ORDER), order).alias("w"))
            .select("vid", "uid", "w.*"))


def registry_rows(parsed: DataFrame) -> DataFrame:
    """Candidate registry rows from ``/ci/info`` messages whose first data element is an object."""
    first = F.get("_data", F.lit(0))
    info = jsonx.fields(first, ["brand", "deviceID", "serialNumber", "swVersion", "deviceType"])
    return (parsed.where((F.col("resource") == "/ci/info") & F.col("vid").isNotNull()
                         & F.col("evt_time").isNotNull() & info.isNotNull())
            .select("vid", jsonx.as_text(info["brand"]).alias("brand"),
                    jsonx.as_text(info["deviceID"]).alias("device_id"),
                    jsonx.as_text(info["serialNumber"]).alias("serial_number"),
                    jsonx.as_text(info["swVersion"]).alias("sw_version"),
                    jsonx.as_long(info["deviceType"]).alias("device_type"),
                    "ro_name", F.col("evt_time").alias("last_seen"), "landed_at", "file_name",
                    "line_no"))


REGISTRY_ORDER = ["last_seen", "landed_at", "file_name", "line_no"]
REGISTRY_COLUMNS = ["vid", "brand", "device_id", "serial_number", "sw_version", "device_type",
                    "ro_name", "last_seen"]


def latest_per_appliance(rows: DataFrame) -> DataFrame:
    """One registry row per vid: the message with the latest instant, then landing order."""
    payload = F.struct(*REGISTRY_COLUMNS[1:], *REGISTRY_ORDER[1:])
    return (rows.groupBy("vid")
            .agg(F.max_by(payload, F.struct(*REGISTRY_ORDER)).alias("w"))
            .select("vid", *[F.col(f"w.{c}").alias(c) for c in REGISTRY_COLUMNS[1:]],
                    *[F.col(f"w.{c}").alias(c) for c in REGISTRY_ORDER[1:]]))


def route_folder(parsed: DataFrame) -> Column:
    """Output folder of a raw line: its exact resource text, or NULL ('_unrouted') when the line
    is not readable or its resource is not a JSON string."""
    res = F.col("_doc.resource")
    return F.when(jsonx.is_string(res), jsonx.as_text(res))
