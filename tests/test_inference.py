"""Inferred schemas and the messages read with them, against plain Python."""

import json

import brute
from pyspark.sql.types import StructType

from eventide.operators import inference

KINDS = {str: "string", bool: "boolean", int: "double", float: "double", list: "array", dict: "struct"}


def kind_of(values):
    """Type of a field from all its values: a name, or the kinds of what it holds."""
    values = [v for v in values if v is not None]
    names = {KINDS[type(v)] for v in values}
    if names == {"array"}:
        return [kind_of([x for v in values for x in v])]
    if names == {"struct"}:
        return {k: kind_of([v[k] for v in values if k in v]) for k in {k for v in values for k in v}}
    return names.pop() if len(names) == 1 else "string" if names else None


def read(value, kind):
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if isinstance(kind, list):
        return [read(x, kind[0]) for x in value]
    if isinstance(kind, dict):
        return {k: read(v, kind[k]) for k, v in value.items()}
    return value


def bare(value):
    """Without nulls and empty objects in fields, which count as missing."""
    if isinstance(value, dict):
        return {k: bare(v) for k, v in value.items() if v is not None and bare(v) != {}}
    return [bare(x) for x in value] if isinstance(value, list) else value


def plain(kind):
    """A Spark type as ``kind_of`` gives it."""
    if hasattr(kind, "elementType"):
        return [plain(kind.elementType)]
    if isinstance(kind, StructType):
        return {f.name: plain(f.dataType) for f in kind}
    return None if kind.typeName() == "void" else kind.typeName()


def check(found, values, schema):
    objects = [brute.read_object(x) for x in values]
    kind = kind_of([x for x in objects if x is not None])
    assert plain(schema) == (kind or {})
    for r, x in zip(found, objects, strict=True):
        assert r.corrupt == (x is None)
        assert bare(json.loads(r.parsed or "null")) == (None if x is None else bare(read(x, kind)))


def test_mixed_fields_and_odd_lines(spark):
    rows = ['{"a":1,"b":{"c":"x","C":2.5},"l":[1,2.5]}', '{"a":null,"b":{"c":{"z":[1,true]}},"l":["t",null,{"k":[]}],"we ird`":true}',
            '{"b":{},"e":{},"n":null}', '{"x":1}}', None, "", "[1]", '{"m":[{"p":1},{"q":"s"}],"d.o":1,"a<b":"OBJECT<"}', '{"a":7,"a":8}']
    df = spark.createDataFrame([(x,) for x in rows], "value string").coalesce(1)
    schema = inference.infer_schema(df)
    check(inference.read_with(df, schema).collect(), rows, schema)
    assert inference.infer_schema(df.limit(0)) == StructType() == inference.infer_schema(df.where("value = '[1]'"))
