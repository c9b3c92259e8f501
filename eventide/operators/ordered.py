"""Ordered work per key that stays parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task. Here every key is cut
into time buckets; ordered work runs per (key, bucket), and a small summary with one row per
(key, bucket) carries what crosses bucket edges (the previous timestamp, the open visit, the
number of earlier rows). The summary is tiny next to the data (keys x buckets), so its own
per-key window is cheap even for the hottest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir

HOUR_US = 3_600_000_000


def _bucket(ts: str, bucket_us: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us)).cast("bigint")


def sessionize(df: DataFrame, keys: list[str], ts: str, tiebreak: list[str], gap_seconds: float,
               bucket_us: int = HOUR_US, out: str = "visit") -> DataFrame:
    """Add ``out``: the (ts, *tiebreak) struct of the first event of each row's visit.

    Per key, rows ordered by (ts, *tiebreak) form a visit until the next row comes more than
    ``gap_seconds`` later; rows exactly ``gap_seconds`` apart stay together.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    order = [F.col(ts)] + [F.col(c) for c in tiebreak]
    b = "_bkt"
    with_b = df.withColumn(b, _bucket(ts, bucket_us))
    local = Window.partitionBy(*keys, b).orderBy(*order)
    per_key = Window.partitionBy(*keys).orderBy(b)
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)

    # Previous event time: within the bucket, else the last one of the previous non-empty bucket.
    bmax = with_b.groupBy(*keys, b).agg(F.max(ts).alias("_bmax"))
    bprev = bmax.select(*keys, b, F.lag("_bmax").over(per_key).alias("_prev_bucket_ts"))
    flagged = (with_b.withColumn("_prev", F.lag(ts).over(local))
               .join(bprev, [*keys, b], "left")
               .withColumn("_prev", F.coalesce("_prev", "_prev_bucket_ts"))
               .withColumn("_start", F.when(
                   F.col("_prev").isNull()
                   | (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev")) > F.lit(gap_us)),
                   F.struct(*order)))
               .drop("_prev_bucket_ts", "_prev"))
    # Visit start: the last start so far in the bucket, else the last start of earlier buckets.
    bstart = flagged.groupBy(*keys, b).agg(F.max("_start").alias("_bstart"))
    carried = bstart.select(*keys, b, F.last("_bstart", ignorenulls=True).over(earlier).alias("_carry"))
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (flagged.withColumn("_local", F.last("_start", ignorenulls=True).over(upto))
            .join(carried, [*keys, b], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_local", "_carry", "_start", b))


def rank_in_key(df: DataFrame, keys: list[str], ts: str, tiebreak: list[str],
                bucket_us: int = HOUR_US, out: str = "rn") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key in (ts, *tiebreak) order.

    Rows equal in the whole order get distinct consecutive positions (any order among them,
    since they are indistinguishable in the order).
    """
    b = "_bkt"
    with_b = df.withColumn(b, _bucket(ts, bucket_us))
    local = Window.partitionBy(*keys, b).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    per_key = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = (with_b.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, b, F.coalesce(F.sum("_n").over(per_key), F.lit(0)).alias("_before")))
    return (with_b.withColumn("_local_rn", F.row_number().over(local))
            .join(counts, [*keys, b], "left")
            .withColumn(out, (F.col("_before") + F.col("_local_rn")).cast("bigint"))
            .drop("_local_rn", "_before", b))


def last_before(df: DataFrame, keys: list[str], order: list[str], value: str, out: str, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: the last ``value`` that is not NULL among the key's rows before the row.

    Rows go by the columns ``order``, of which the first is a time; keys and times are not NULL. The rows are
    read twice, so they are checkpointed first.
    """
    ensure_checkpoint_dir(df.sparkSession)
    timed = df.withColumn("_bkt", _bucket(order[0], bucket_us)).checkpoint()
    nearby = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    carried = (timed.groupBy(*keys, "_bkt").agg(newest.alias("_final"))
               .select(*keys, "_bkt", F.last("_final", ignorenulls=True).over(before).alias("_carry")))
    return (timed.withColumn("_near", F.last(value, ignorenulls=True).over(nearby)).join(carried, [*keys, "_bkt"])
            .withColumn(out, F.coalesce("_near", "_carry")).drop("_bkt", "_near", "_carry"))


def closest(df: DataFrame, keys: list[str], ts: str, value: Column, out: str, after: bool = False,
            own: bool = False, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the key that come earlier than the row.

    ``value`` starts with the time, so that the greatest is the latest; NULLs are passed over.
    ``own`` also looks at rows of the same time, the row itself included. ``after`` looks the other
    way, for the smallest ``value`` among later rows. Keys and times are not NULL. The rows are read
    twice, so they are checkpointed first.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    at, pick = F.unix_micros(F.col(ts)), F.max
    if after:
        at, pick = -at, F.min
    timed = df.withColumn("_at", at).withColumn("_bkt", F.floor(at / F.lit(bucket_us)).cast("bigint"))
    nearby = (Window.partitionBy(*keys, "_bkt").orderBy("_at")
              .rangeBetween(Window.unboundedPreceding, 0 if own else -1))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy(*keys, "_bkt").agg(pick(value).alias("_best"))
               .select(*keys, "_bkt", pick("_best").over(before).alias("_carry")))
    return (timed.withColumn("_near", pick(value).over(nearby)).join(carried, [*keys, "_bkt"])
            .withColumn(out, F.coalesce("_near", "_carry")).drop("_at", "_bkt", "_near", "_carry"))
