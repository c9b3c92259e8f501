"""Streams over folders go on after a stop, and word counts match plain Python."""

import gzip
import re
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from eventide.plans import device, stages, streams, trips
from eventide.sources.inbox import inbox_lines


def test_trip_stream_resumes(spark, data_dir, tmp_path):
    writes = spark.read.parquet(f"{data_dir}/trip_writes.parquet")
    land = lambda part: (writes.where(F.pmod(F.xxhash64("uuid", "write_no"), F.lit(2)) == part).repartition(2)
                         .write.mode("append").parquet(f"{tmp_path}/tables/trip_writes.parquet"))
    run = lambda: streams.trip_writes_as_stream(spark, f"{tmp_path}/tables", f"{tmp_path}/run", max_files=1)
    land(1)
    assert run().count() > 0
    land(0)
    whole = Counter(map(tuple, trips.trip_upsert_snapshot(spark, data_dir).collect()))
    assert Counter(map(tuple, run().collect())) == whole
    assert Counter(map(tuple, run().collect())) == whole


def test_folder_split_resumes(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    kept = '{"Document":{"resource":"/ci/info"}}'
    # made-up lines: wanted twice, another type, blank, null, cut off
    first = [kept, kept, '{"Document":{"resource":"/CI/info"}}', "", "null", kept[:-1]]
    run = lambda: {r.file_name.split("/")[-1]: tuple(r)[1:] for r in
                   streams.inbox_folder_split(spark, str(inbox), run_dir=f"{tmp_path}/run", max_files=1).collect()}
    assert run() == {}
    (inbox / "a.json.gz").write_bytes(gzip.compress("\n".join(first).encode()))
    assert run() == {"a.json.gz": (6, 2, 1, 3)}
    (inbox / "b.json").write_text(kept + "\n")
    assert run() == run() == {"a.json.gz": (6, 2, 1, 3), "b.json": (1, 1, 0, 0)}
    assert [r.value for r in spark.read.text(f"{tmp_path}/run/out/outbox").collect()] == [kept] * 3
    assert Counter(r.value for r in inbox_lines(spark, str(inbox)).collect()) == Counter([*first, kept])


def test_few_tasks_list_many_folders(spark, tmp_path):
    for n in range(100):
        (tmp_path / f"{n}").mkdir()
        (tmp_path / f"{n}" / "a.json").write_text("{}\n")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "lists an inbox")
    lines = inbox_lines(spark, str(tmp_path), stream=True)
    sc.setLocalProperty("spark.jobGroup.id", None)
    found = [sc.statusTracker().getStageInfo(stage).numTasks for job in sc.statusTracker().getJobIdsForGroup("listing")
             for stage in sc.statusTracker().getJobInfo(job).stageIds]
    assert lines.isStreaming and found and max(found) <= 4 * sc.defaultParallelism
    assert inbox_lines(spark, str(tmp_path)).count() == 100


def test_validation_writes_lines_without_holding_them(spark, tmp_path, monkeypatch):
    # made-up lines: valid ones of two types, the first twice, then a short id, a cut line and a blank one
    good = ('{"VID":"v1","messageKey":"k","ROProfil":"p","EvtDateTime":"t","Document":{"sID":1,"msgID":2,'
            '"resource":"/ci/info","data":[]}}')
    values = [good, good, good.replace("/ci/info", "/ro/values"), good.replace('"v1"', '"v"'), good[:-1], ""]
    (spark.createDataFrame([("a", n, x, datetime(2026, 3, 1)) for n, x in enumerate(values)],
                           "file_name string, line_no int, value string, landed_at timestamp")
     .write.parquet(f"{tmp_path}/device_lines.parquet"))

    def held(self, *args):
        raise AssertionError("a batch is held, whole lines and all")
    monkeypatch.setattr(type(spark.range(1)), "persist", held)
    columns = ["file_name", "line_no", "valid", "errors", "ro_profil", "resource"]
    rows = lambda df: Counter(map(str, df.select(*columns).collect()))
    expected = rows(device.inbox_validation_report(spark, str(tmp_path)))
    for _ in range(2):  # the second call reads nothing anew
        assert rows(streams.inbox_validation_stream(spark, str(tmp_path), run_dir=f"{tmp_path}/run")) == expected
    folder = lambda name: spark.read.parquet(f"{tmp_path}/run/out/outcome={name}")
    accepted, quarantine = folder("accepted"), folder("quarantine")
    assert accepted.where("not valid or value is null or raw is not null").isEmpty()
    assert quarantine.where("valid or value is not null").isEmpty()
    assert rows(accepted) + rows(quarantine) == expected
    assert [accepted.count(), sorted(r.raw for r in quarantine.collect())] == [3, sorted(values[3:])]


def test_word_frequencies(spark, data_dir):
    words, docs = Counter(), Counter()
    for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").collect():
        found = [x for x in re.split(r"[^a-zA-Z_0-9]", (r.text or "").lower()) if x]
        words.update(found)
        docs.update(set(found))
    assert {r.word: (r.occurrences, r.docs) for r in stages.document_word_frequencies(spark, data_dir).collect()} == {
        w: (n, docs[w]) for w, n in words.items()}
