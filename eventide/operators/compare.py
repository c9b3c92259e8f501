"""Multiset comparison of two sets of text lines (an output folder against the expected one)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_diff(actual: DataFrame, expected: DataFrame, value: str = "value") -> DataFrame:
    """Lines whose number of occurrences differs, with both counts and the side that has more.

    Each side is counted per distinct line first (partial aggregation), so only one row per
    distinct line and side crosses the shuffle; equal multisets give an empty result.
    """
    tagged = (actual.select(F.col(value).alias("value"), F.lit(1).alias("_a"), F.lit(0).alias("_e"))
              .unionByName(expected.select(F.col(value).alias("value"), F.lit(0).alias("_a"),
                                           F.lit(1).alias("_e"))))
    counts = tagged.groupBy("value").agg(F.sum("_a").cast("bigint").alias("actual_count"),
                                         F.sum("_e").cast("bigint").alias("expected_count"))
    return (counts.where(F.col("actual_count") != F.col("expected_count"))
            .withColumn("side", F.when(F.col("actual_count") > F.col("expected_count"), F.lit("actual"))
                        .otherwise(F.lit("expected"))))
