"""Setting periods, version error rates, schema drift and the product funnel against plain Python."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import rows
from eventide.operators import drift, history
from eventide.operators import messages as msg
from eventide.operators.stages import EnrichStage
from eventide.plans import device


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_value_periods(spark, folder):
    lines = spark.read.parquet(f"{folder}/device_lines.parquet").withColumnRenamed("value", "line")
    parsed = msg.with_instant(msg.with_message(lines, ["vid", "resource", "evt_date_time"], "line",
                                               keep=["file_name", "line_no", "landed_at", "line"]))
    points = defaultdict(dict)
    for r in rows(msg.latest_value_reports(parsed, "line")):
        order = (r["landed_at"], r["file_name"], r["line_no"], r["line"].encode(), r["pos"])
        instants = points[r["vid"], r["uid"]]
        instants[r["evt_time"]] = max(instants.get(r["evt_time"], (order, r["value"])), (order, r["value"]))
    expected = Counter()
    for key, instants in points.items():
        periods = []
        for at, (_, value) in sorted(instants.items()):
            if not periods or periods[-1][0] != value:
                periods.append((value, at))
        ends = [at for _, at in periods[1:]] + [None]
        expected.update((*key, value, at, end) for (value, at), end in zip(periods, ends))
    found = device.appliance_value_history(spark, folder)
    assert found.columns == ["vid", "uid", "value", "valid_from", "valid_to"]
    assert Counter(map(tuple, found.collect())) == expected
    latest = device.appliance_latest_values(spark, folder).select("vid", "uid", "value")
    assert Counter(map(tuple, latest.collect())) == Counter(k[:3] for k in expected if k[4] is None)


def _message(vid, at, resource="/ro/values", code=None, **element):
    return json.dumps({"VID": vid, "EvtDateTime": f"2024-01-01T{at}:00Z",
                       "Document": {"resource": resource, "code": code, "data": [element]}})


def test_version_error_rates(spark):
    # made-up messages: an update at 05:00, one message before any version is known, one redelivery
    texts = [_message("a", "00:30", code=7), _message("a", "01:00", "/ci/info", brand="X", swVersion="1"),
             _message("a", "04:59", code=1), _message("a", "04:59", code=1), _message("a", "05:00", code="text"),
             _message("a", "05:00", "/ci/info", brand="X", swVersion="2"), _message("a", "09:00", code=3),
             _message("b", "02:00", "/ci/info", brand="X", swVersion="2"), "junk", None]
    found = history.version_error_rates(spark.createDataFrame([(x,) for x in texts], "value string"))
    assert {tuple(r) for r in found.collect()} == {
        (None, None, 1, 1, 1, 1.0), ("X", "1", 1, 2, 1, 0.5), ("X", "2", 2, 4, 1, 0.25)}


def test_version_error_rates_count_each_message_once(spark, folder):
    lines = spark.read.parquet(f"{folder}/device_lines.parquet").select("value").distinct()
    parsed = msg.with_instant(msg.with_message(lines, ["vid", "evt_date_time"]))
    total = device.firmware_error_rates(spark, folder).agg(F.sum("messages")).first()[0]
    assert total == parsed.where("vid is not null and evt_time is not null").count()


def test_schema_drift(spark, folder):
    text = '{"VID":null,"Document":{"sID":3.0,"code":"7","data":[{"max":1.5},{"max":2,"New":[1,1e400]}]},"x":9223372036854775808}'
    found = drift.schema_drift(spark.createDataFrame([(text,), (text,), ('{"VID":1}}',), ("",), (None,)], "value string"))
    assert {(r.path, r.json_type, r.status) for r in found.collect() if r.messages == 2} == {
        ("/VID", "null", "expected"), ("/Document", "object", "expected"), ("/Document/sID", "long", "expected"),
        ("/Document/code", "string", "mistyped"), ("/Document/data", "array", "expected"),
        ("/Document/data/[]", "object", "expected"), ("/Document/data/[]/max", "double", "mistyped"),
        ("/Document/data/[]/max", "long", "expected"), ("/Document/data/[]/New", "array", "unknown"),
        ("/Document/data/[]/New/[]", "long", "unknown"), ("/Document/data/[]/New/[]", "double", "unknown"),
        ("/x", "double", "unknown")}
    whole = {(r.path, r.json_type): r.messages for r in device.inbox_schema_drift(spark, folder).collect()}
    parsed = msg.parse_lines(spark.read.parquet(f"{folder}/device_lines.parquet"))
    assert whole["/Document", "object"] == parsed.where("_doc is not null").count()


def test_enrich_stage_keeps_input_columns(spark, data_dir):
    df = spark.createDataFrame([("{}", "kept", "Bonn")], "text string, value string, city string")
    stage = EnrichStage(inputCol="text", outputCol="enriched", networksPath=f"{data_dir}/geo_networks.parquet")
    row = stage.transform(df).first()
    assert (row.text, row.value, row.city) == ("{}", "kept", "Bonn") and json.loads(row.enriched)["raw"] == "{}"
