"""Keyed streams give what their batch twins give, however their input lands, and strict reading holds."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.functions import jsonx, text
from eventide.plans import streams
from eventide.streaming import processors


def plain(df):
    """Rows in order; means are compared with a tolerance."""
    out = []
    for r in df.select(*sorted(df.columns)).collect():
        exact = tuple(str(x) for x in r if not isinstance(x, float))
        out.append((exact, *(x for x in r if isinstance(x, float))))
    return sorted(out)


def equal(found, expected):
    found, expected = plain(found), plain(expected)
    assert len(found) == len(expected) > 0
    for a, b in zip(found, expected):
        assert a[0] == b[0] and a[1:] == pytest.approx(b[1:], abs=1e-6)


def made_up(spark, table, rng):
    """Rows of a few keys in visits with short and long pauses, in no order at all."""
    at, rows = datetime(2026, 3, 1), []
    for n in range(240):
        at += timedelta(seconds=rng.choice([1, 3, 10, 10.001, 31, 130, 131] + [4000] * (n % 12 == 0)))
        key = rng.choice("abc")
        if table == "cart_events":
            event = rng.choice(["SHOPPER_ADDED_ITEM_TO_CART"] * 3 + ["SHOPPER_PLACED_ORDER", "SHOPPER_SEARCHED"])
            value = f'{{"event":"{event}","shopperId":"{key}","items":["i{n}"],"timestamp":"{at.isoformat()}"}}'
            rows.append((value.encode(), 0, n, at))
        elif table == "user_actions":
            rows.append((f'{{"userId":"{key}"}}'.encode(), 0, n, at))
        elif table == "socket_lines":
            rows.append((f"{key} {rng.choice('abc')}", at))
        else:
            rows += [(key, at + timedelta(seconds=i), rng.random(), rng.random()) for i in range(rng.choice([1, 4, 12]))]
    rng.shuffle(rows)
    schema = {"socket_lines": "value string, timestamp timestamp",
              "sensor_readings": "stationId string, timestamp timestamp, pressure double, temp double"}
    return rows, schema.get(table, "value binary, partition int, offset long, timestamp timestamp")


def test_sessions_run_until_they_close(spark, tmp_path):
    at = datetime(2026, 3, 1)
    land = lambda *rows: spark.createDataFrame([(x, at + timedelta(seconds=s)) for x, s in rows], "value string, timestamp timestamp").coalesce(
        1).write.mode("append").parquet(f"{tmp_path}/socket_lines.parquet")
    updates = lambda: Counter((r.id, r.num_events) for r in streams.session_updates_stream(
        spark, str(tmp_path), run_dir=f"{tmp_path}/run", close=False).collect())
    land(("a b", 0), ("a", 5))
    assert updates() == {("a", 2): 1, ("b", 1): 1}
    land(("a", 12))
    assert updates() == {("a", 2): 1, ("b", 1): 1, ("a", 3): 1}


class Held:
    """State and timers of one key, in memory. Counts how often a list is read."""

    def __init__(self):
        self.timers, self.reads = set(), 0
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.discard

    def getListState(self, name, schema):
        held = self

        class Rows(list):
            def get(self):
                held.reads += 1
                return iter(list(self))

            def put(self, rows):
                self[:] = rows
            appendList = list.extend
        return Rows()

    def getValueState(self, name, schema):
        class Value:
            value = None
            get = lambda self: self.value
            exists = lambda self: self.value is not None
            update = lambda self, value: setattr(self, "value", value)
            clear = lambda self: setattr(self, "value", None)
        return Value()

    def getCurrentWatermarkInMs(self):
        return self.watermark

    def results(self, job, watermark):
        """What the timers behind a watermark give, each fired once."""
        self.watermark, found = watermark, []
        for at in sorted(t for t in self.timers if t <= watermark):
            found += job.handleExpiredTimer(("k",), self, None)
            self.timers.discard(at)
        return found


@pytest.mark.parametrize("kind", [processors.Carts, processors.Sessions, processors.Presence])
def test_many_visits_are_closed_by_few_reads(spark, kind):
    job, held, visits = kind(10_000_000), Held(), 200
    job.init(held)
    held.watermark = 0
    rows = [{"t": n * 60_000_000, "partition": 0, "offset": n, "event": "SHOPPER_ADDED_ITEM_TO_CART", "items": [str(n)]}
            for n in range(visits)]
    list(job.handleInputRows(("k",), rows, held))
    found = held.results(job, visits * 30_000)  # half of them
    found += held.results(job, visits * 60_000)
    assert len(set(map(str, found))) == len(found) == visits * (2 if kind is processors.Presence else 1)
    assert held.reads <= 3 and not held.timers


def test_only_one_object_is_readable(spark):
    good = ['{"a":1}', ' {"a":3.0}\n']
    bad = ['{"a":1}}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1', "[1]", "null", "", None]
    df = spark.createDataFrame([(x,) for x in good + bad], "t string").withColumn("v", jsonx.parse_object(F.col("t")))
    assert {r.t for r in df.where("v is not null").select("t").collect()} == set(good)
    numbers = spark.createDataFrame([('{"a":3.00000000001}',), ('{"a":1e-11}',), ('{"a":3.0}',)], "t string")
    found = numbers.select(jsonx.as_long(jsonx.get(jsonx.parse_object(F.col("t")), "$.a"))).collect()
    assert [r[0] for r in found] == [None, None, 3]


def test_last_separator_before_a_line_end_counts(spark):
    df = spark.createDataFrame([("foo \u0085",)], "t string")
    assert df.select(text.whitespace_tokens(F.col("t"))).first()[0] == ["foo", "\u0085"]
