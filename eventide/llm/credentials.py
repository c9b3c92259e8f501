"""Finding credentials in texts: sure forms by pattern, weak ones only beside who they belong to."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.rows import small_batches, with_columns

#: Kinds of findings in the order in which equal starts are listed. The first three stand alone.
KINDS = ("assign", "access", "hex", "identifier", "credential", "endpoint")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts that mean nothing alone: who logs in, a value that looks generated, and where.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
                        re.ASCII | re.IGNORECASE)
CREDENTIAL = re.compile(r"(?<![\w+/=.-])(?<!:(?=//))(?=[\w+/=-]*[0-9])(?=[\w+/=-]*[A-Z])(?=[\w+/=-]*[a-z])[\w+/=-]{16,}", re.ASCII)
ENDPOINT = re.compile(r"\b(?:[a-z][a-z0-9+.-]*://[^\s\"'<>]+|(?:[a-z0-9-]+\.)+[a-z]{2,}:[0-9]{2,5}\b)",
                      re.ASCII | re.IGNORECASE)


def _linked(text: str, base: list[tuple[int, int, int]], reach: int) -> list[tuple[int, int, int]]:
    """Generated-looking values with an identifier within ``reach`` code points, and the parts around them."""
    who = [m.span() for m in IDENTIFIER.finditer(text)]
    who += [(a, b) for a, b, kind in base if kind == 1]
    if not who:
        return []
    what = [m.span() for m in CREDENTIAL.finditer(text)]
    if not what:
        return []
    where = [m.span() for m in ENDPOINT.finditer(text)]
    parts = {3: sorted(who), 4: what, 5: where}
    starts = {kind: [a for a, _ in spans] for kind, spans in parts.items()}
    taken = sorted((a, b) for a, b, _ in base)
    out = set()
    for a, b in what:
        at = bisect_right(taken, (a, len(text)))
        if any(x < b and a < y for x, y in taken[max(0, at - 1): at + 1]):
            continue
        near = {kind: parts[kind][bisect_left(starts[kind], a - reach):bisect_right(starts[kind], b + reach)] for kind in (3, 5)}
        # the value of an identifier is no secret of its own, unless an endpoint shows that it lets someone in
        if near[3] and near[5] or any(y <= a or b <= x for x, y in near[3]):
            out.add((a, b, 4))
            out.update((*span, kind) for kind, spans in near.items() for span in spans)
    known = {(a, b) for a, b, _ in base}
    return [x for x in out if x[:2] not in known]


def spans_of(text: str | None, reach: int) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of every finding in a text, in order."""
    if not text:
        return []
    base = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    base += [(*m.span(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    base += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(base + _linked(text, base, reach), key=lambda x: (x[0], x[2], x[1]))


def find_secrets(df: DataFrame, text: str = "text", secrets: str = "secrets", reach: int = 200) -> DataFrame:
    """``df`` with an array of findings (kind, start, end in code points, end exclusive) per text.

    Named assignments, access keys and long hex runs are always reported. A generated-looking value
    is reported only if an access identifier starts within ``reach`` code points of it. Identifiers
    and endpoints that close are reported with it. Null and empty texts have no findings; rows are kept as they
    are; an input column named ``secrets`` is replaced.
    """
    df = df.drop(secrets)
    small_batches(df)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for batch in batches:
            values = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans_of(x, reach)]
                      for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.list_(kind))],
                                             names=[*batch.schema.names, secrets])

    return df.mapInArrow(scan, with_columns(df, f"`{secrets}` array<struct<kind:string,start:long,end:long>>"))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every finding replaced by ``mark``, overlapping ones by a single mark."""
    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts.to_pylist(), spans.to_pylist()):
            if value and found:
                parts, done = [], 0
                for x in found:
                    if x["end"] > done:
                        parts += [value[done:x["start"]], mark] if x["start"] >= done else []
                        done = x["end"]
                value = "".join(parts) + value[done:]
            out.append(value)
        return pa.array(out, pa.string())

    return replaced(text, secrets)


def listed(secrets: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
