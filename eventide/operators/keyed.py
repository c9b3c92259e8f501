"""Keyed event jobs in batch form: carts, sessions, presence and count-window means.

These are the batch twins of the stateful streams in ``eventide.streaming``: a timeout becomes
a gap in event time, and the end of the input closes every open visit. Ordering per key uses
``ordered.sessionize`` / ``ordered.rank_in_key``, which stay parallel for a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import jsonx
from eventide.functions.text import space_words
from eventide.functions.timex import parse_utc_instant, plus_seconds
from eventide.operators.ordered import rank_in_key, sessionize

ADDED = "SHOPPER_ADDED_ITEM_TO_CART"
ORDERED = "SHOPPER_PLACED_ORDER"
ABANDONED = "SHOPPER_ABANDONED_CART"
#: Length of the stretches in which a visit's cart is worked out, and readings that a task averages in a row.
STRETCH_US, READINGS = 600_000_000, 10_000


def decode_cart_events(records: DataFrame, value: str = "value") -> DataFrame:
    """Typed cart events from topic records; unreadable records are dropped.

    A record is used when its value is one JSON object whose ``shopperId`` and ``event`` are JSON
    strings and whose ``timestamp`` text reads as a UTC instant. ``items`` keeps the JSON strings
    of the items array in order (empty when missing or not an array).
    """
    v = jsonx.parse_object(F.col(value).cast("string"))
    parsed = records.withColumn("_v", v)
    f = jsonx.fields(F.col("_v"), ["event", "shopperId", "items", "timestamp"])
    parsed = parsed.withColumn("_f", f)
    ts_text = F.when(jsonx.is_string(F.col("_f.timestamp")), jsonx.as_text(F.col("_f.timestamp")))
    items = F.transform(F.filter(F.coalesce(jsonx.as_array(F.col("_f.items")),
                                            F.array().cast("array<variant>")),
                                 lambda e: jsonx.is_string(e)), jsonx.as_text)
    out = parsed.select("partition", "offset",
                        jsonx.as_text(F.col("_f.event")).alias("event"),
                        jsonx.as_text(F.col("_f.shopperId")).alias("shopper_id"),
                        items.alias("items"), parse_utc_instant(ts_text).alias("event_time"),
                        jsonx.is_string(F.col("_f.event")).alias("_e"),
                        jsonx.is_string(F.col("_f.shopperId")).alias("_s"))
    return out.where(F.col("_e") & F.col("_s") & F.col("event_time").isNotNull()).drop("_e", "_s")


def abandoned_carts(events: DataFrame, gap_seconds: float = 10.0) -> DataFrame:
    """One alert per visit that ends with a non-empty cart.

    Per shopper, events in (event_time, partition, offset) order form a visit until the next one
    comes more than ``gap_seconds`` later. Adds append their items, an order empties the cart,
    other events change nothing. The alert holds the items added after the visit's last order,
    in order of adding, stamped with the visit's last event time plus the gap.
    """
    visits = sessionize(events, ["shopper_id"], "event_time", ["partition", "offset"], gap_seconds)
    pos = F.struct("event_time", "partition", "offset")
    adds = F.when(F.col("event") == ADDED, F.struct(pos.alias("p"), F.col("items").alias("items")))
    # What a stretch of a visit does to the cart: whether it empties it, and what it adds after that. Stretches
    # are put together in order, so that a visit without end is spread over many tasks.
    stretch = F.floor(F.unix_micros("event_time") / STRETCH_US)
    stretches = (visits.groupBy("shopper_id", "visit", stretch.alias("stretch"))
                 .agg(F.max("event_time").alias("last"), F.max(F.when(F.col("event") == ORDERED, pos)).alias("ordered"),
                      F.array_sort(F.collect_list(adds)).alias("adds"))
                 .withColumn("adds", F.filter("adds", lambda a: F.col("ordered").isNull() | (a["p"] > F.col("ordered")))))
    part = F.struct("stretch", F.transform("adds", lambda a: a["items"]).alias("items"))
    per_visit = (stretches.groupBy("shopper_id", "visit")
                 .agg(F.max("last").alias("last"), F.max(F.when(F.col("ordered").isNotNull(), F.col("stretch"))).alias("emptied"),
                      F.array_sort(F.collect_list(part)).alias("parts")))
    kept = F.filter("parts", lambda p: F.col("emptied").isNull() | (p["stretch"] >= F.col("emptied")))
    return (per_visit.withColumn("items", F.flatten(F.flatten(F.transform(kept, lambda p: p["items"]))))
            .where(F.size("items") > 0)
            .select("shopper_id", plus_seconds(F.col("last"), gap_seconds).alias("alert_time"),
                    F.lit(ABANDONED).alias("event"), "items"))


def abandoned_items(alerts: DataFrame) -> DataFrame:
    """Per sku: occurrences across all alerts and the number of alerts holding it."""
    exploded = alerts.select(F.monotonically_increasing_id().alias("_a"), F.explode("items").alias("sku"))
    return (exploded.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("_a").alias("carts")))


def product_funnel(shopper_events: DataFrame, cart_events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per sku: product views, items put into carts, ordered and left behind, and the share left behind.

    What was put into a cart and is in none of the ``alerts`` was ordered.
    """
    v = jsonx.parse_object(F.col("value").cast("string"))
    read = shopper_events.select(v.alias("_v")).select(jsonx.get(F.col("_v"), "$.event").alias("event"),
                                                       jsonx.get(F.col("_v"), "$.product.sku").alias("sku"))
    views = (read.where((jsonx.as_text(F.col("event")) == "SHOPPER_VIEWED_PRODUCT") & jsonx.is_string(F.col("sku")))
             .select(jsonx.as_text(F.col("sku")).alias("sku"), F.lit("views").alias("step")))
    added = cart_events.where(F.col("event") == ADDED).select(F.explode("items").alias("sku"), F.lit("added").alias("step"))
    left = alerts.select(F.explode("items").alias("sku"), F.lit("abandoned").alias("step"))
    steps = [F.count(F.when(F.col("step") == s, 1)).alias(s) for s in ("views", "added", "abandoned")]
    return (views.union(added).union(left).groupBy("sku").agg(*steps)
            .select("sku", "views", "added", (F.col("added") - F.col("abandoned")).alias("ordered"), "abandoned",
                    F.when(F.col("added") > 0, F.col("abandoned") / F.col("added")).alias("abandon_rate")))


def word_events(lines: DataFrame, value: str = "value", ts: str = "timestamp") -> DataFrame:
    """One event per word of each line (split on single spaces, Java rules), with the line's time."""
    return lines.select(F.explode(space_words(F.col(value))).alias("word"), F.col(ts).alias("timestamp"))


def sessions(events: DataFrame, key: str = "word", ts: str = "timestamp",
             gap_seconds: float = 10.0) -> DataFrame:
    """Closed sessions per id: start, duration (ms, last minus first), event count, expired."""
    visits = sessionize(events, [key], ts, [], gap_seconds)
    return (visits.groupBy(F.col(key).alias("id"), "visit")
            .agg(F.min(ts).alias("start_time"), F.max(ts).alias("_end"),
                 F.count(F.lit(1)).cast("int").alias("num_events"))
            .select("id", "start_time",
                    (F.unix_millis("_end") - F.unix_millis("start_time")).alias("duration_ms"),
                    "num_events", F.lit(True).alias("expired")))


def session_histogram(closed: DataFrame) -> DataFrame:
    """Sessions and mean duration per event count."""
    return (closed.groupBy("num_events")
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration_ms").alias("mean_duration_ms")))


def decode_user_actions(records: DataFrame, value: str = "value") -> DataFrame:
    """(user_id, timestamp) of records whose value is a JSON object with a string ``userId``."""
    parsed = records.withColumn("_v", jsonx.parse_object(F.col(value).cast("string")))
    uid = jsonx.get(F.col("_v"), "$.userId")
    return (parsed.where(jsonx.is_string(uid))
            .select(jsonx.as_text(uid).alias("user_id"), "timestamp", "partition", "offset"))


def presence(actions: DataFrame, timeout_seconds: float = 130.0) -> DataFrame:
    """Status changes per user: active at a visit's first time, inactive at its last + timeout."""
    visits = sessionize(actions, ["user_id"], "timestamp", ["partition", "offset"], timeout_seconds)
    per = (visits.groupBy("user_id", "visit")
           .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    on = per.select("user_id", F.col("_first").alias("at"), F.lit(True).alias("active"))
    off = per.select("user_id", plus_seconds(F.col("_last"), timeout_seconds).alias("at"),
                     F.lit(False).alias("active"))
    return on.unionByName(off)


READING_ORDER = ["pressure", "temp"]


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings with both pressure and temp, with the station id in snake case."""
    return (readings.where(F.col("pressure").isNotNull() & F.col("temp").isNotNull())
            .select(F.col("stationId").alias("station_id"), "timestamp", "pressure", "temp"))


def _window_row(start: Column, end: Column, p: Column, t: Column) -> list[Column]:
    return [start.alias("start_time"), end.alias("end_time"), p.alias("pressure_avg"),
            t.alias("temp_avg")]


def count_window_means(readings: DataFrame, size: int = 10, gap_seconds: float = 30.0,
                       keep: str = "last") -> DataFrame:
    """Count-window means per station run, one row per reading from the ``size``-th of a run on.

    ``keep="last"`` averages the latest ``size`` readings of the run (a sliding window);
    ``keep="first"`` averages the first ``size`` readings of the run, as a buffer that appends and
    keeps its head does.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    usable = usable_readings(readings)
    runs = sessionize(usable, ["station_id"], "timestamp", READING_ORDER, gap_seconds, out="run")
    ranked = rank_in_key(runs, ["station_id", "run"], "timestamp", READING_ORDER, out="_k")
    if keep == "last":
        # every share of a run also gets the readings just before it, so that a run can be cut anywhere
        own = F.floor((F.col("_k") - 1) / READINGS)
        ahead = F.floor((F.col("_k") + size - 2) / READINGS)
        dealt = ranked.withColumn("_own", own).withColumn("_share", F.explode(F.sequence(own, ahead)))
        frame = Window.partitionBy("station_id", "run", "_share").orderBy("_k").rowsBetween(-(size - 1), 0)
        out = dealt.select("_k", "_own", "_share", "station_id", *_window_row(
            F.first("timestamp").over(frame), F.last("timestamp").over(frame),
            F.avg("pressure").over(frame), F.avg("temp").over(frame)))
        return out.where((F.col("_k") >= size) & (F.col("_own") == F.col("_share"))).drop("_k", "_own", "_share")
    head = (ranked.where(F.col("_k") <= size)
            .groupBy("station_id", "run")
            .agg(F.count(F.lit(1)).alias("_n"), *_window_row(
                F.min("timestamp"), F.max("timestamp"), F.avg("pressure"), F.avg("temp")))
            .where(F.col("_n") == size).drop("_n"))
    return (ranked.where(F.col("_k") >= size).select("station_id", "run")
            .join(head, ["station_id", "run"]).drop("run"))


def warmup_means(readings: DataFrame, size: int = 10, min_count: int = 3) -> DataFrame:
    """One row per reading: zeros with epoch times before the ``min_count``-th reading of a
    station, then the means of its first ``min(k, size)`` readings."""
    usable = usable_readings(readings)
    ranked = rank_in_key(usable, ["station_id"], "timestamp", READING_ORDER, out="_k")
    head = ranked.where(F.col("_k") <= size)
    w = Window.partitionBy("station_id").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    stats = head.select("station_id", "_k", F.struct(*_window_row(
        F.first("timestamp").over(w), F.col("timestamp"), F.avg("pressure").over(w),
        F.avg("temp").over(w))).alias("s"))
    per_station = stats.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_k", "s"))).alias("_stats"))
    epoch = F.timestamp_micros(F.lit(0))
    zeros = F.struct(*_window_row(epoch, epoch, F.lit(0.0), F.lit(0.0)))
    joined = ranked.join(per_station, "station_id")
    row = F.when(F.col("_k") < min_count, zeros).otherwise(
        F.element_at(F.col("_stats"), F.least(F.col("_k"), F.lit(size))))
    return joined.select("station_id", row.alias("r")).select("station_id", "r.*")


def late_readings(readings: DataFrame, delay_seconds: float = 120.0, file: str = "file", row: str = "row",
                  chunk_rows: int = 1_000_000) -> DataFrame:
    """Mark readings that arrive behind the watermark (max event time seen so far minus delay).

    Readings arrive in the order of ``file``, a value that sorts as files landed, then of ``row``, the
    position inside it. Each chunk of a file is ordered by itself; one row a chunk carries the
    greatest time on to later ones.
    """
    chunk = [file, "_chunk"]
    chunked = readings.withColumn("_chunk", F.floor(F.col(row) / F.lit(chunk_rows)))
    local = Window.partitionBy(*chunk).orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = (chunked.groupBy(*chunk).agg(F.max("timestamp").alias("_max"))
               .select(*chunk, F.max("_max").over(earlier).alias("_carry")))
    seen = F.greatest(F.col("_seen"), F.col("_carry"))
    watermark = F.timestamp_micros(F.unix_micros(seen) - F.lit(int(delay_seconds * 1_000_000)))
    return (chunked.withColumn("_seen", F.max("timestamp").over(local)).join(carried, chunk)
            .select(F.col("stationId").alias("station_id"), "timestamp", "pressure", "temp", watermark.alias("watermark"))
            .withColumn("late", F.coalesce(F.col("timestamp") < F.col("watermark"), F.lit(False))))


def station_daily_stats(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, temperature min/max/mean and mean pressure."""
    from eventide.functions.timex import utc_date
    return (readings.groupBy(F.col("stationId").alias("station_id"),
                             utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temp").alias("temp_min"),
                 F.max("temp").alias("temp_max"), F.avg("temp").alias("temp_avg"),
                 F.avg("pressure").alias("pressure_avg")))
