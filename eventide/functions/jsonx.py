"""Strict JSON reading on Spark's Variant type.

A record is *readable* when its text is exactly one JSON object without repeated keys,
surrounded by nothing but JSON white space. ``try_parse_json`` already rejects repeated keys,
cut text and a leading byte-order mark, but ignores text after a complete value. So the text is
parsed as the first of two array elements, of which the second is its length.

Field reading follows one convention throughout the package:

- a *string field* takes a JSON string as is and any other JSON value as its compact JSON text
  (JSON null stays NULL);
- a *long field* takes an integer, or a decimal with no fraction such as ``3.0``; anything else
  (text, fractions, out-of-range numbers) is NULL.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_BLANKS = " \t\n\r"
INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is one JSON object without repeated keys, else NULL."""
    size = F.length(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), size, F.lit("]")))

    def first(pair: Column) -> Column:
        alone = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "bigint") == size)
        return F.when(alone, F.get(pair, F.lit(0)))

    found = F.get(F.transform(F.array(F.try_variant_get(both, "$", "array<variant>")), first), F.lit(0))
    return F.when(F.ltrim(text, F.lit(JSON_BLANKS)).startswith("{"), found)


def vtype(v: Column) -> Column:
    """Variant type name: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID' (JSON null),
    'OBJECT<...>', 'ARRAY<...>'; NULL when the value is absent."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    """True when the variant holds a JSON string; false for other values, JSON null and absence."""
    return F.coalesce(vtype(v) == F.lit("STRING"), F.lit(False))


def get(v: Column, path: str) -> Column:
    """Sub-variant at a JSON path, NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def fields(v: Column, names: list[str]) -> Column:
    """Struct of sub-variants for the given keys when ``v`` is a JSON object, else NULL.

    Keys match exactly (case counts); absent keys give NULL fields.
    """
    ddl = ",".join(f"`{n}`:variant" for n in names)
    return F.try_variant_get(v, "$", f"struct<{ddl}>")


def as_array(v: Column) -> Column:
    """``array<variant>`` when ``v`` holds a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_text(v: Column) -> Column:
    """String-field rule: JSON strings as is, other values as compact JSON text, JSON null as NULL."""
    return F.try_variant_get(v, "$", "string")


def is_long(v: Column) -> Column:
    """True when the variant holds an integer, or a number equal to an integer, within the long range."""
    t = vtype(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    integral_number = as_long.isNotNull() & (
        t.startswith("DECIMAL") & F.try_variant_get(v, "$", "string").rlike(r"^-?[0-9]+(\.0*)?\z")
        | t.isin("DOUBLE", "FLOAT") & (F.try_variant_get(v, "$", "double") == as_long.cast("double")))
    return F.coalesce(t.isin(*INT_TYPES) & as_long.isNotNull() | integral_number, F.lit(False))


def as_long(v: Column) -> Column:
    """Long-field rule: integers and integral decimals, else NULL."""
    return F.when(is_long(v), F.try_variant_get(v, "$", "bigint"))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def json_literal(value) -> Column:
    """A constant JSON value as a variant column."""
    return F.parse_json(F.lit(json.dumps(value)))


def json_null() -> Column:
    """The JSON value ``null`` as a variant (not SQL NULL)."""
    return F.parse_json(F.lit("null"))


def as_object_map(v: Column) -> Column:
    """``map<string, variant>`` of a JSON object, NULL for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def set_keys(obj: Column, updates: dict[str, Column]) -> Column:
    """Object ``obj`` (a variant) with keys set to new variant values, all other keys kept.

    Replaced keys are removed before the new entries are added, so the result never holds a key
    twice. Returns a ``map<string, variant>``.
    """
    names = list(updates)
    kept = F.map_filter(as_object_map(obj), lambda k, _v: ~k.isin(*names))
    added = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                              F.array(*[updates[n] for n in names]))
    return F.map_concat(kept, added)


def map_to_variant(m: Column) -> Column:
    """A ``map<string, variant>`` as a JSON object variant."""
    return F.to_variant_object(m)


def deep_merge(v: Column, patch) -> Column:
    """Merge a constant JSON object ``patch`` into the variant ``v`` (a JSON object).

    Where both sides hold objects they merge key by key, recursively; on any other conflict the
    patch wins; keys found on only one side stay. The recursion is unrolled over the patch's
    shape when the plan is built, so evaluation is a fixed set of map operations per row.
    """
    updates = {}
    for key, pval in patch.items():
        current = F.try_variant_get(v, f"$['{key}']" if "'" not in key else "$." + key, "variant")
        if isinstance(pval, dict):
            merged = map_to_variant(deep_merge(current, pval))
            updates[key] = F.when(is_object(current), merged).otherwise(json_literal(pval))
        else:
            updates[key] = json_literal(pval)
    return set_keys(v, updates)
