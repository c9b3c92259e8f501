"""Puts results of keyed streams right where rows came too late to be folded in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import sessionize


def with_late_rows(results: DataFrame, late: DataFrame, events: DataFrame, key: str, ts: str, order: list[str],
                   gap_seconds: float | None, inside: Column | None, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``results`` as they were if no row had come late.

    ``late`` has the ``key`` and the time ``ts`` of each late row, ``events`` all rows that landed. Only visits
    that hold a late row are computed again, by ``compute``; what the stream said about any part of them
    goes. ``inside`` is a time within the visit that a result is about. Without ``gap_seconds`` a key's
    rows are one visit.
    """
    late = late.select(key, ts).distinct()
    own = events.join(late.select(key).distinct(), key, "left_semi")
    if gap_seconds is None:
        return results.join(late.select(key).distinct(), key, "left_anti").unionByName(compute(own))
    visits = sessionize(own, [key], ts, order, gap_seconds)
    touched = visits.join(late, [key, ts], "left_semi").select(key, "visit").distinct()
    again = visits.join(touched, [key, "visit"], "left_semi")
    spans = (again.groupBy(F.col(key).alias("_key"), "visit").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last")))
    gone = (F.col(key) == F.col("_key")) & inside.between(F.col("_first"), F.col("_last"))
    return results.join(spans, gone, "left_anti").unionByName(compute(again.drop("visit")))
