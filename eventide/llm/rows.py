"""Small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventide.session import scratch_path


def with_columns(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` followed by the columns of ``ddl``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor costs no rerun."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_batches(df: DataFrame, rows: int = 1000) -> None:
    """Lets the session hand Python ``rows`` rows at once: ten times as many texts take much memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
