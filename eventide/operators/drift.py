"""Fields and types that messages really carry, next to the declared ones."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonx
from eventide.operators.messages import ENVELOPE
from eventide.session import ship_package

#: Declared fields of a data element and of a document that hold text, and those that hold whole numbers.
ELEMENT_TEXTS = """parentUID uid value access brand deviceID deviceInfo eNumber fdString haVersion hwVersion mac
serialNumber shipSki swVersion vib default execution""".split()
ELEMENT_LONGS = "customerIndex deviceType enumType max min stepSize".split()
DOCUMENT_TEXTS = "resource action".split()
DOCUMENT_LONGS = "sID msgID version code".split()


def declared_types() -> dict[str, str]:
    """JSON type of every declared path of a device message."""
    document, element = "/Document", "/Document/data/[]"
    found = {document: "object", f"{document}/data": "array", element: "object", f"{element}/available": "boolean"}
    for parent, kind, names in (("", "string", [k for k, _ in ENVELOPE]), (document, "string", DOCUMENT_TEXTS),
                                (document, "long", DOCUMENT_LONGS), (element, "string", ELEMENT_TEXTS),
                                (element, "long", ELEMENT_LONGS)):
        found |= {f"{parent}/{name}": kind for name in names}
    return found


def _number(text: str) -> Decimal | float:
    try:
        return Decimal(text)
    except ArithmeticError:  # an exponent beyond any decimal
        return float(text)


def json_type(value) -> str:
    """Type of a value read with numbers as decimals; 3.0 is a long."""
    if isinstance(value, Decimal):
        return "long" if -2 ** 63 <= value < 2 ** 63 and value == value.to_integral_value() else "double"
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "double")


def typed_paths(text: str) -> set[tuple[str, str]]:
    """All (path, type) pairs below the root of a JSON object."""
    found, todo = set(), [("", json.loads(text, parse_int=_number, parse_float=_number, strict=False))]
    while todo:
        path, value = todo.pop()
        inner = value.items() if isinstance(value, dict) else (("[]", x) for x in value) if isinstance(value, list) else ()
        for name, child in inner:
            below = f"{path}/{name}"
            found.add((below, json_type(child)))
            todo.append((below, child))
    return found


def schema_drift(lines: DataFrame, value: str = "value") -> DataFrame:
    """(path, json_type, messages, status) of everything found in readable lines.

    ``status`` is 'unknown' for a path that is not declared, 'mistyped' for a value of another type
    than declared, else 'expected'; null suits every type.
    """
    ship_package(lines.sparkSession)

    def count(batches):
        for batch in batches:
            seen = Counter(pair for text in batch.column(0).to_pylist() for pair in typed_paths(text))
            paths = [path.encode("utf-8", "replace").decode() for path, _ in seen]  # half of a surrogate pair is no text
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array([kind for _, kind in seen], pa.string()),
                 pa.array(list(seen.values()), pa.int64())], names=["path", "json_type", "n"])

    readable = lines.where(jsonx.parse_object(F.col(value)).isNotNull()).select(value)
    found = (readable.mapInArrow(count, "path string, json_type string, n long")
             .groupBy("path", "json_type").agg(F.sum("n").alias("messages")))
    declared = F.create_map(*[F.lit(x) for pair in declared_types().items() for x in pair])
    expected = F.try_element_at(declared, F.col("path"))
    status = (F.when(expected.isNull(), "unknown")
              .when((F.col("json_type") == "null") | (F.col("json_type") == expected), "expected").otherwise("mistyped"))
    return found.withColumn("status", status)
