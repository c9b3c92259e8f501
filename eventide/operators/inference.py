"""One schema for JSON messages whose fields are not declared, and the messages read with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, NullType, StringType, StructField, StructType, VariantType)

from eventide.functions import jsonx


def _simple(found: DataType) -> DataType:
    """A type merged by Spark as one of string, boolean, double (any number), array and struct; mixtures are strings."""
    if isinstance(found, StructType):
        return StructType([StructField(f.name, _simple(f.dataType)) for f in found])
    if isinstance(found, ArrayType):
        return ArrayType(_simple(found.elementType))
    if isinstance(found, (StringType, VariantType)):
        return StringType()
    return found if isinstance(found, (BooleanType, NullType)) else DoubleType()


def _reading(kind: DataType) -> DataType:
    """The type to read a field with: only strings change values, all others keep them as they stand."""
    if isinstance(kind, StructType) and len(kind):
        return StructType([StructField(f.name, _reading(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_reading(kind.elementType))
    return kind if isinstance(kind, StringType) else VariantType()


def infer_schema(records: DataFrame, value: str = "value") -> StructType:
    """The fields of all readable messages at any depth, by exact name.

    Objects merge field by field, arrays by their elements; null fits every type. A field with values of
    several types is a string. Text that is not one JSON object without repeated keys is passed over.
    """
    found = records.select(jsonx.parse_object(F.col(value).cast("string")).alias("v")).agg(F.schema_of_variant_agg("v")).first()[0]
    merged = DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")) if found else None
    return _simple(merged) if isinstance(merged, StructType) else StructType()


def read_with(records: DataFrame, schema: StructType, value: str = "value", parsed: str = "parsed") -> DataFrame:
    """``records`` with ``corrupt`` and the message as a JSON object of ``schema``, NULL if it can't be read.

    In string fields other values become their compact JSON text.
    """
    v = jsonx.parse_object(F.col(value).cast("string"))
    body = F.col("_v").try_cast(_reading(schema)) if len(schema) else F.col("_v")
    return (records.withColumn("_v", v).withColumn("corrupt", F.col("_v").isNull())
            .withColumn(parsed, F.when(~F.col("corrupt"), F.to_json(body))).drop("_v"))
