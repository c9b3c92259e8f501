"""One document per shopper, merged from the JSON objects of all their events."""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonx

#: Events of a shopper that are merged by one task, as a length of time.
STRETCH = "10 minutes"


def patch_of(value):
    """What a JSON value does to the value before it: an object changes keys, anything else replaces it.

    A change is a dict of patches by key. A replacement is a list: of a value, or of a change to start afresh with.
    """
    return {k: patch_of(v) for k, v in value.items()} if isinstance(value, dict) else [value]


def then(first, second):
    """The patch that does ``first``, then ``second``. Patches of neighbouring stretches combine in any grouping."""
    if isinstance(second, list):
        return second
    if isinstance(first, list):
        return [then(first[0], second) if isinstance(first[0], dict) else second]
    return first | {k: then(first[k], v) if k in first else v for k, v in second.items()}


def applied(patch):
    """The value that a patch leaves where there was none."""
    if isinstance(patch, list):
        return applied(patch[0]) if isinstance(patch[0], dict) else patch[0]
    return {k: applied(v) for k, v in patch.items()}


def shopper_profiles(records: DataFrame, value: str = "value") -> DataFrame:
    """(shopper_id, events, last_seen, profile): the readable events of each shopper merged in order.

    Events go by (timestamp, partition, offset). Objects merge key by key at any depth; otherwise the newer value
    replaces the older one. Stretches of time are merged by themselves first, so that a shopper with many
    events is spread over many tasks; what is left of a stretch is as large as its profile.
    """
    text = F.col(value).cast("string")
    id = jsonx.get(jsonx.parse_object(text), "$.shopper.id")
    order = F.struct("timestamp", "partition", "offset").alias("at")
    events = (records.select(F.when(jsonx.is_string(id), jsonx.as_text(id)).alias("shopper_id"), order, text.alias("text"))
              .where("shopper_id is not null").withColumn("stretch", F.window("at.timestamp", STRETCH)["start"]))

    def merged(group: pa.Table, read) -> tuple[pa.Table, object]:
        group = group.take(pa.array(sorted(range(len(group)), key=lambda n, at=group.column("at").to_pylist(): tuple(at[n].values()))))
        return group, reduce(then, map(read, group.column("text").to_pylist()))

    def stretch(group: pa.Table) -> pa.Table:
        group, patch = merged(group, lambda x: patch_of(json.loads(x)))
        return pa.table({"shopper_id": group.column("shopper_id")[:1], "at": group.column("at")[-1:], "n": [len(group)],
                         "text": [json.dumps(patch)]})

    def whole(group: pa.Table) -> pa.Table:
        n = sum(group.column("n").to_pylist())
        group, patch = merged(group, json.loads)
        return pa.table({"shopper_id": group.column("shopper_id")[:1], "events": [n], "last_seen": pa.array(
            [group.column("at")[-1].as_py()["timestamp"]], group.schema.field("at").type.field("timestamp").type),
            "profile": [json.dumps(applied(patch), ensure_ascii=False)]})

    stretches = events.groupBy("shopper_id", "stretch").applyInArrow(
        stretch, "shopper_id string, at struct<timestamp:timestamp,partition:int,offset:long>, n long, text string")
    return stretches.groupBy("shopper_id").applyInArrow(whole, "shopper_id string, events long, last_seen timestamp, profile string")
