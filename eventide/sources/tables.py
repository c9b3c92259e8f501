"""Reading the input tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> StructType:
    return read_table(spark, tables_dir, name).schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of one input table read as a stream (each landed file is picked up once).

    A table stored as a folder is watched as is; a table stored as a single file is watched
    through its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(table_schema(spark, tables_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
