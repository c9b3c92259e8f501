"""Inbox folders of JSON-lines files, compressed or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How many tasks list the folders of an inbox. Spark would start one for each folder, up to 10,000.
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def inbox_lines(spark: SparkSession, folder: str, stream: bool = False, max_files: int | None = None) -> DataFrame:
    """(file_name, value, landed_at): every line of the files under ``folder``, blank ones included.

    ``file_name`` is the file's full path, ``landed_at`` its modification time. As a stream, each file
    is read once, up to ``max_files`` in a batch. Sets ``LISTING_CONF`` in the session to a few tasks a core.
    """
    spark.conf.set(LISTING_CONF, 4 * spark.sparkContext.defaultParallelism)
    reader = (spark.readStream if stream else spark.read).option("recursiveFileLookup", True)
    if stream and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file_name"), "value",
                                      F.col("_metadata.file_modification_time").alias("landed_at"))
