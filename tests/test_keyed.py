"""Keyed batch jobs (carts, sessions, presence, count windows) against plain-Python versions."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

import brute
from conftest import rows
from eventide.operators import keyed


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _utc(t):
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t


def _round(rows_):
    return Counter(tuple(round(x, 9) if isinstance(x, float) else (_utc(x) if isinstance(x, datetime) else x)
                         for x in r) for r in rows_)


def test_cart_rules_small(spark):
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    ev = lambda s, sec, items, off: ("p", 0, off, s, items, t0 + timedelta(seconds=sec))
    data = [
        ("ADD", "a", 0, ["a"], 1), ("ADD", "a", 5, ["a", "b"], 2),             # [a, a, b] at 15
        ("ADD", "b", 0, ["a"], 3), ("ORD", "b", 5, [], 4),                    # nothing
        ("ADD", "c", 0, ["a"], 5), ("VIEW", "c", 8, [], 6),                   # [a] at 18
        ("ADD", "d", 0, ["a"], 7), ("ORD", "d", 1, [], 8), ("ADD", "d", 2, ["b"], 9),  # [b] at 12
        ("VIEW", "e", 0, [], 10),                                             # nothing
        ("ADD", "f", 0, ["x"], 11), ("ADD", "f", 10, ["y"], 12),              # exactly 10 s: one visit
    ]
    names = {"ADD": keyed.ADDED, "ORD": keyed.ORDERED, "VIEW": "SHOPPER_VIEWED_PRODUCT"}
    df = spark.createDataFrame(
        [(0, off, names[e], s, items, t0 + timedelta(seconds=sec)) for e, s, sec, items, off in data],
        "partition int, offset long, event string, shopper_id string, items array<string>, event_time timestamp")
    got = {r["shopper_id"]: (r["items"], _utc(r["alert_time"]) - t0) for r in rows(keyed.abandoned_carts(df))}
    assert got == {"a": (["a", "a", "b"], timedelta(seconds=15)), "c": (["a"], timedelta(seconds=18)),
                   "d": (["b"], timedelta(seconds=12)), "f": (["x", "y"], timedelta(seconds=20))}


def test_session_gap_edges(spark):
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([("s", t0), ("s", t0 + timedelta(seconds=10)), ("s", t0 + timedelta(seconds=21))],
                               "word string, timestamp timestamp")
    got = sorted((r["num_events"], r["duration_ms"]) for r in rows(keyed.sessions(df)))
    assert got == [(1, 0), (2, 10000)]


def test_count_window_small(spark):
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([("s", t0 + timedelta(seconds=i), None, 1.0, float(i + 1)) for i in range(12)],
                               "stationId string, timestamp timestamp, location struct<lon:double,lat:double>, pressure double, temp double")
    last = sorted(r["temp_avg"] for r in rows(keyed.count_window_means(df, keep="last")))
    first = sorted(r["temp_avg"] for r in rows(keyed.count_window_means(df, keep="first")))
    assert last == [5.5, 6.5, 7.5] and first == [5.5, 5.5, 5.5]
    assert rows(keyed.count_window_means(df.limit(9))) == []


def test_hot_key_split_across_buckets(spark):
    """Sessions spanning many hour buckets come out whole."""
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([("hot", t0 + timedelta(seconds=5 * i)) for i in range(3000)]
                               + [("hot", t0 + timedelta(days=1))], "word string, timestamp timestamp")
    got = sorted(r["num_events"] for r in rows(keyed.sessions(df)))
    assert got == [1, 3000]


def test_endless_visits_and_runs_are_cut_into_shares(spark, monkeypatch):
    from datetime import datetime, timedelta

    from eventide.operators import keyed as op
    monkeypatch.setattr(op, "READINGS", 7)
    monkeypatch.setattr(op, "STRETCH_US", 20_000_000)
    at = lambda n: datetime(2026, 3, 1) + timedelta(seconds=9 * n)
    readings = spark.createDataFrame([("st", at(n), float(n), 1.0) for n in range(100)], "stationId string, timestamp timestamp, pressure double, temp double")
    found = sorted((r.start_time, r.end_time, r.pressure_avg) for r in op.count_window_means(readings).collect())
    assert found == [(at(n - 9), at(n), n - 4.5) for n in range(9, 100)]
    events = [("s", at(n), 0, n, op.ORDERED if n in (30, 61) else op.ADDED, [f"i{n}", "x"]) for n in range(100)]
    carts = spark.createDataFrame(events, "shopper_id string, event_time timestamp, partition int, offset long, event string, items array<string>")
    [alert] = op.abandoned_carts(carts).collect()
    assert alert["items"] == [x for n in range(62, 100) for x in (f"i{n}", "x")]
    assert op.abandoned_carts(carts.where("offset <= 61")).count() == 0
