"""Keyed streaming jobs. Those on the event clock keep typed state (``eventide.streaming.processors``).

They declare a watermark on the event time. Rows behind it are not dropped: they come out with their
time in ``late_at`` and no result, for ``eventide.streaming.repair``. ``hold_s`` waits longer for late rows.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.streaming import processors
from eventide.streaming import state as sm

STATE_SCHEMA = "s string, next_us long"


def _keyed(events: DataFrame, key: str, ts: str, delay: str, processor: processors.Keyed, *fields: str) -> DataFrame:
    """Runs ``processor`` for each value of ``key``, on the time ``ts`` and the ``fields`` of its rows."""
    # without the watermarked column itself, Spark leaves late rows to the processor
    rows = events.withWatermark(ts, delay).select(F.col(key).alias("key"), F.unix_micros(ts).alias("t"), *fields)
    found = rows.groupBy("key").transformWithState(processor, processor.output, "Update", "EventTime")
    return found.withColumn("late_at", F.timestamp_micros("late_us")).drop("late_us")


def _us(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def _duration_ms(text: str) -> int:
    number, unit = text.split()
    scale = {"second": 1000, "seconds": 1000, "minute": 60_000, "minutes": 60_000,
             "hour": 3_600_000, "hours": 3_600_000, "millisecond": 1, "milliseconds": 1}[unit]
    return int(float(number) * scale)


def _ts(col: str):
    return F.timestamp_micros(F.col(col))


def cart_alerts(events: DataFrame, gap_s: float = 10.0, delay: str = "1 day", hold_s: float = 0.0) -> DataFrame:
    """Abandoned-cart alerts from decoded cart events (event clock)."""
    out = _keyed(events, "shopper_id", "event_time", delay, processors.Carts(_us(gap_s), _us(hold_s)),
                 "partition", "offset", "event", "items")
    return out.select(F.col("key").alias("shopper_id"), _ts("alert_us").alias("alert_time"), "event", "items", "late_at")


def cart_alerts_wall_clock(events: DataFrame, timeout: str = "10 seconds") -> DataFrame:
    """The wall-clock cart job: alerts after ``timeout`` of processing time, stamped with it."""
    timeout_ms = _duration_ms(timeout)
    names = ["t", "p", "o", "event", "items"]
    prepared = events.select(F.col("shopper_id").alias("_key"),
                             F.unix_micros("event_time").alias("t"), F.col("partition").alias("p"),
                             F.col("offset").alias("o"), "event", "items")

    def func(key, frames, state):
        k = key[0]
        if k is None:
            return
        evs = []
        for pdf in frames:
            for rec in pdf[names].to_dict("records"):
                rec["items"] = list(rec["items"]) if rec["items"] is not None else []
                evs.append(rec)
        current = json.loads(state.get[0]) if state.exists else {}
        now_us = state.getCurrentProcessingTimeMs() * 1000
        outputs, new = sm.step_carts_wall_clock(current, evs, now_us, state.hasTimedOut)
        if new is None:
            state.remove()
        else:
            state.update((json.dumps(new), None))
            state.setTimeoutDuration(timeout_ms)
        if outputs:
            frame = pd.DataFrame(outputs)
            frame.insert(0, "_key", k)
            yield frame

    out = (prepared.groupBy("_key").applyInPandasWithState(
        func, "_key string, alert_us long, event string, items array<string>", STATE_SCHEMA,
        "update", GroupStateTimeout.ProcessingTimeTimeout))
    return out.select(F.col("_key").alias("shopper_id"), _ts("alert_us").alias("alert_time"),
                      "event", "items")


def word_sessions(words: DataFrame, gap_s: float = 10.0, delay: str = "1 minute", hold_s: float = 0.0) -> DataFrame:
    """Per-word sessions: running updates (expired = false) and final rows (expired = true)."""
    out = _keyed(words, "word", "timestamp", delay, processors.Sessions(_us(gap_s), _us(hold_s)))
    return out.select(F.col("key").alias("id"), _ts("start_us").alias("start_time"), "duration_ms", "num_events", "expired", "late_at")


def presence_changes(actions: DataFrame, timeout_s: float = 130.0, delay: str = "1 hour", hold_s: float = 0.0) -> DataFrame:
    """Status changes per user from decoded actions (user_id, timestamp)."""
    out = _keyed(actions, "user_id", "timestamp", delay, processors.Presence(_us(timeout_s), _us(hold_s)))
    return out.select(F.col("key").alias("user_id"), _ts("at_us").alias("at"), "active", "late_at")


def _station_means(readings: DataFrame, delay: str, processor: processors.Readings) -> DataFrame:
    usable = readings.where((F.col("pressure").isNotNull() & F.col("temp").isNotNull()) | F.col("stationId").isNull())
    out = _keyed(usable, "stationId", "timestamp", delay, processor, "pressure", "temp")
    return out.select(F.col("key").alias("station_id"), _ts("start_us").alias("start_time"), _ts("end_us").alias("end_time"),
                      "pressure_avg", "temp_avg", "late_at")


def count_windows(readings: DataFrame, size: int = 10, gap_s: float = 30.0, keep: str = "last",
                  delay: str = "2 minutes", hold_s: float = 7200.0) -> DataFrame:
    """Count-window means per station run (see ``keyed.count_window_means``), streamed."""
    kind = {"last": processors.SlidingReadings, "first": processors.Readings}[keep]
    return _station_means(readings, delay, kind(size, _us(gap_s), _us(hold_s)))


def warmup(readings: DataFrame, size: int = 10, min_count: int = 3, delay: str = "2 minutes", hold_s: float = 7200.0) -> DataFrame:
    """Warm-up means per station (see ``keyed.warmup_means``), streamed."""
    return _station_means(readings, delay, processors.WarmUp(size, min_count, _us(hold_s)))
