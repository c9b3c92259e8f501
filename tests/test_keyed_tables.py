"""Keyed tables, profiles and recovered events against plain Python."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from eventide.operators import profiles
from eventide.plans import device
import brute


def test_tables_follow_the_inbox(spark, tmp_path):
    at = lambda n: f"2026-03-01T10:00:{n:02d}Z"
    # made-up device messages
    value = lambda vid, uid, x, t: json.dumps({"VID": vid, "EvtDateTime": t, "Document": {"resource": "/ro/values", "data": [{"uid": uid, "value": x}]}})
    info = lambda vid, v, t: json.dumps({"VID": vid, "EvtDateTime": t, "ROName": "r", "Document": {"resource": "/ci/info", "data": [{"swVersion": v}]}})
    files = [[value("a", "u", "1", at(5)), value("b", "u", "1", at(5)), info("a", "v1", at(1))],
             [value("a", "u", "0", at(4)), value("b", "u", "2", at(6)), value("b", "w", "9", at(1)), info("a", "v2", at(2)), "{"],
             [value("a", "u", "1", at(5)), info("c", "v9", at(3)), info("a", "v0", at(0))]]
    want = [({("a", "u"): "1", ("b", "u"): "1"}, {"a": "v1"}), ({("a", "u"): "1", ("b", "u"): "2", ("b", "w"): "9"}, {"a": "v2"}),
            ({("a", "u"): "1", ("b", "u"): "2", ("b", "w"): "9"}, {"a": "v2", "c": "v9"})]
    for n, lines in enumerate(files):
        rows = [(f"f{n}", i + 1, x, datetime(2026, 3, 1, 11, n)) for i, x in enumerate(lines)]
        (spark.createDataFrame(rows, "file_name string, line_no int, value string, landed_at timestamp").coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/device_lines.parquet"))
        for _ in range(2 if n == 2 else 1):  # a call without new files changes nothing
            latest = device.appliance_latest_values(spark, str(tmp_path), f"{tmp_path}/latest").collect()
            known = device.appliance_registry(spark, str(tmp_path), f"{tmp_path}/registry").collect()
            assert ({(r.vid, r.uid): r.value for r in latest}, {r.vid: r.sw_version for r in known}) == want[n]


json_values = st.recursive(st.none() | st.integers(0, 3) | st.just([1]), lambda x: st.dictionaries(st.sampled_from("abc"), x, max_size=3), max_leaves=8)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from("abc"), json_values, max_size=3), min_size=3, max_size=6), st.integers(1, 2))
def test_patches_merge_like_objects_in_any_grouping(objects, cut):
    def merge(a, b):
        return {**a, **{k: merge(a[k], v) if isinstance(v, dict) and isinstance(a.get(k), dict) else v for k, v in b.items()}}

    expected = {}
    for x in objects:
        expected = merge(expected, x)
    patches = [json.loads(json.dumps(profiles.patch_of(x))) for x in objects]
    left, right = patches[0], patches[cut]
    for p in patches[1:cut]:
        left = profiles.then(left, p)
    for p in patches[cut + 1:]:
        right = profiles.then(right, p)
    assert profiles.applied(profiles.then(left, right)) == expected


def _events(spark, folder):
    return sorted(spark.read.parquet(f"{folder}/shopper_events.parquet").collect(), key=lambda r: (r.timestamp, r.partition, r.offset))


def _shopper(text):
    m = brute.read_object(text)
    s = m.get("shopper") if m else None
    return m, s["id"] if isinstance(s, dict) and isinstance(s.get("id"), str) else None
