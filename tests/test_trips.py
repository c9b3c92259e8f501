"""Versioned trip table against a plain-Python replay of the writes."""

from collections import Counter

import pytest

from conftest import rows
from eventide.operators import versioned as vt
from eventide.plans import trips


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _replay(writes, begin=None, end=None):
    per_commit = {}
    for r in writes:
        k = (r["partitionpath"], r["uuid"])
        cur = per_commit.setdefault(r["write_no"], {})
        order = lambda x: tuple((v is not None, v) for v in (x["ts"], x["fare"], x["rider"], x["driver"]))
        if k not in cur or order(r) > order(cur[k]):
            cur[k] = r
    table = {}
    for c in sorted(per_commit):
        if (begin is not None and c <= begin) or (end is not None and c > end):
            continue
        for k, r in per_commit[c].items():
            table[k] = (c, r)
    return table, {c: len(v) for c, v in per_commit.items()}


def _as_rows(table):
    return Counter((c, r["uuid"], r["partitionpath"], r["ts"], r["rider"], r["driver"], r["fare"],
                    r["begin_lon"], r["begin_lat"], r["end_lon"], r["end_lat"]) for c, r in table.values())


def _got(df):
    return Counter(tuple(r[c] for c in vt.TRIP_COLUMNS) for r in rows(df))


def test_reads(spark, folder):
    writes = rows(spark.read.parquet(f"{folder}/trip_writes.parquet"))
    snap, counts = _replay(writes)
    commits = sorted(counts)
    assert _got(trips.trip_upsert_snapshot(spark, folder)) == _as_rows(snap)
    assert [(r["commit"], r["rows"]) for r in rows(trips.trip_commit_list(spark, folder))] == \
        [(c, counts[c]) for c in commits][:50]
    begin = commits[-2] if len(commits) > 1 else 0
    assert _got(trips.trip_changes_since(spark, folder)) == _as_rows(_replay(writes, begin=begin)[0])
    assert _got(trips.trip_as_of(spark, folder)) == _as_rows(_replay(writes, begin=0, end=begin)[0])
    first = [w for w in writes if w["write_no"] == min(commits)]
    assert _got(trips.trip_initial_load(spark, folder)) == _as_rows(_replay(first)[0])


def test_filters_after_latest(spark, folder):
    writes = rows(spark.read.parquet(f"{folder}/trip_writes.parquet"))
    snap, _ = _replay(writes)
    want = Counter((r["partitionpath"], r["uuid"], c, r["fare"]) for c, r in snap.values()
                   if r["fare"] is not None and r["fare"] > 20.0)
    got = Counter((r["partition_path"], r["record_key"], r["commit"], r["fare"])
                  for r in rows(trips.trip_fares_over_20(spark, folder)))
    assert got == want
    totals = {r["partition_path"]: r for r in rows(trips.trip_partition_totals(spark, folder))}
    for pp in {k[0] for k in snap}:
        fares = [r["fare"] for (p, _), (c, r) in snap.items() if p == pp]
        nn = [f for f in fares if f is not None]
        assert totals[pp]["trips"] == len(fares)
        assert totals[pp]["null_fares"] == len(fares) - len(nn)
        assert totals[pp]["fare_sum"] == (pytest.approx(sum(nn)) if nn else None)


def test_repeated_write_is_idempotent(spark, data_dir):
    from eventide.session import scratch_path
    writes = spark.read.parquet(f"{data_dir}/trip_writes.parquet")
    table = vt.VersionedTable(spark, scratch_path(spark, "trips-test"))
    w1 = writes.where("write_no = 1").drop("write_no")
    table.initial_load(w1)
    before = Counter(tuple(r[c] for c in vt.TRIP_COLUMNS[1:]) for r in rows(vt.trip_view(table.read())))
    table.upsert(w1)
    after = Counter(tuple(r[c] for c in vt.TRIP_COLUMNS[1:]) for r in rows(vt.trip_view(table.read())))
    assert before == after
    assert table.commits() == [1, 2]
