"""Device inbox jobs checked line by line against plain-Python versions of the reading rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import rows
from eventide.operators import messages as msg
from eventide.plans import device

SUMMARY = msg.SUMMARY


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/device_lines.parquet")


def _py_lines(spark, folder):
    return rows(_lines(spark, folder))


def _key(r, cols):
    return tuple(r[c] for c in cols)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_summary_columns_match_rules(spark, folder):
    expected = Counter(_key(brute.summary(r), SUMMARY) for r in _py_lines(spark, folder))
    got = Counter(_key(r, SUMMARY) for r in rows(device._summary(spark, folder).select(*SUMMARY)))
    assert got == expected


def test_filters(spark, folder):
    lines = [brute.summary(r) for r in _py_lines(spark, folder)]
    cases = {
        "messages_with_session": [r for r in lines if r["sid"] is not None],
        "session_messages": [r for r in lines if r["sid"] == device.SESSION_ID],
        "payload_over_limit": [r for r in lines
                               if brute.payload_hit(r["_data"], device.PAYLOAD_UID, 1000)],
        "profile_filter": [r for r in lines if r["ro_profil"] is not None and "HA" in r["ro_profil"]],
    }
    for name, want in cases.items():
        got = Counter(_key(r, SUMMARY) for r in rows(getattr(device, name)(spark, folder)))
        assert got == Counter(_key(r, SUMMARY) for r in want), name


def test_mean_msgid_by_resource(spark, folder):
    groups = {}
    for r in _py_lines(spark, folder):
        s = brute.summary(r)
        if s["_m"] is None:
            continue
        g = groups.setdefault(s["resource"], [0, []])
        g[0] += 1
        if s["msg_id"] is not None:
            g[1].append(s["msg_id"])
    got = {r["resource"]: (r["n"], r["mean_msg_id"]) for r in rows(device.mean_msgid_by_resource(spark, folder))}
    assert set(got) == set(groups)
    for k, (n, ids) in groups.items():
        assert got[k][0] == n
        if ids:
            assert got[k][1] == pytest.approx(sum(ids) / len(ids))
        else:
            assert got[k][1] is None


def test_validation_errors(spark, folder):
    want = Counter((r["file_name"], r["line_no"], tuple(brute.device_errors(r["value"])))
                   for r in _py_lines(spark, folder))
    rep = rows(device.inbox_validation_report(spark, folder))
    got = Counter((r["file_name"], r["line_no"], tuple(r["errors"])) for r in rep)
    assert got == want
    for r in rep:
        assert r["valid"] == (r["errors"] == [])
        if not r["valid"]:
            assert r["ro_profil"] == "" and r["resource"] == ""


def test_classification(spark, folder):
    types = device.CLASSIFY_TYPES
    want = Counter()
    for r in _py_lines(spark, folder):
        m = brute.read_object(r["value"])
        res = brute.sub(brute.sub(m, "Document"), "resource")
        if not isinstance(res, str):
            want[(r["file_name"], r["line_no"], "error", None)] += 1
        else:
            want[(r["file_name"], r["line_no"], "listed" if res in types else "undefined", res)] += 1
    got = Counter(_key(r, ["file_name", "line_no", "label", "resource"])
                  for r in rows(device.inbox_type_classification(spark, folder)))
    assert got == want


def test_read_device_messages_corrupt_flag(spark, folder):
    got = {(r["file_name"], r["line_no"], r["corrupt"]) for r in rows(
        device.read_device_messages(spark, folder).select("file_name", "line_no", "corrupt"))}
    want = {(r["file_name"], r["line_no"], brute.read_object(r["value"]) is None)
            for r in _py_lines(spark, folder)}
    assert got == want


def test_dedupe_and_daily(spark, folder):
    py = _py_lines(spark, folder)
    keys = {}
    for r in py:
        s = brute.summary(r)
        if s["_m"] is None or s["message_key"] is None:
            continue
        cur = keys.setdefault(s["message_key"], [None, 0])
        cur[1] += 1
        cand = (r["landed_at"], r["file_name"], r["line_no"])
        if cur[0] is None or cand < cur[0]:
            cur[0] = cand
    got = {r["message_key"]: ((r["landed_at"], r["file_name"], r["line_no"]), r["copies"])
           for r in rows(device.dedupe_inbox_messages(spark, folder))}
    assert got == {k: (v[0], v[1]) for k, v in keys.items()}


def test_latest_values_batch_equals_one_run(spark, data_dir):
    lines = _lines(spark, data_dir)
    one = device.appliance_latest_values(spark, data_dir)
    from eventide.operators import appliance
    days = [r[0] for r in lines.select(F.to_date("landed_at")).distinct().orderBy(1).collect()]
    table = None
    for day in days:
        batch = lines.where(F.to_date("landed_at") == F.lit(day))
        table = appliance.merge_latest_values(table, batch)
    table = appliance.merge_latest_values(table, lines.where(F.to_date("landed_at") == F.lit(days[0])))
    cols = ["vid", "uid", "value", "evt_time"]
    assert Counter(_key(r, cols) for r in rows(table.select(*cols))) == Counter(
        _key(r, cols) for r in rows(one))
