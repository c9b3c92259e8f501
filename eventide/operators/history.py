"""What held when: periods of appliance settings, and messages by the software version of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonx
from eventide.operators import messages as msg
from eventide.operators.ordered import closest


def value_periods(lines: DataFrame) -> DataFrame:
    """(vid, uid, value, valid_from, valid_to) of every setting; the last period has no end.

    Of several reports for one instant the last landed wins. Neighbouring equal values are one
    period. The periods of a setting leave no gap, whatever order its messages arrived in.
    """
    parsed = msg.with_message(lines.withColumnRenamed("value", "line"), ["vid", "resource", "evt_date_time"], "line",
                              keep=["file_name", "line_no", "landed_at", "line"])
    order = F.struct("landed_at", "file_name", "line_no", "line", "pos")
    points = (msg.latest_value_reports(msg.with_instant(parsed), "line")
              .groupBy("vid", "uid", "evt_time").agg(F.max_by("value", order).alias("value")))
    setting = ["vid", "uid"]
    changes = (closest(points, setting, "evt_time", F.struct("evt_time", "value"), "_before")
               .where(F.col("_before").isNull() | (F.col("_before.value") != F.col("value")))
               .select(*setting, "value", F.col("evt_time").alias("valid_from")))
    return closest(changes, setting, "valid_from", F.col("valid_from"), "valid_to", after=True)


def version_error_rates(lines: DataFrame) -> DataFrame:
    """Appliances, messages and share of messages with an error code per brand and software version.

    A message counts for the version in the latest information message of its appliance so far;
    before the first one, brand and version are NULL. Redelivered lines count once.
    """
    parsed = msg.with_instant(msg.with_message(lines.select("value").distinct(), ["vid", "resource", "code", "evt_date_time"],
                                               keep=["value"]))
    info = jsonx.fields(F.get("_data", F.lit(0)), ["brand", "swVersion"])
    release = F.when((F.col("resource") == "/ci/info") & info.isNotNull(),
                     F.struct("evt_time", "value", jsonx.as_text(info["brand"]).alias("brand"),
                              jsonx.as_text(info["swVersion"]).alias("sw_version")))
    messages = (parsed.where(F.col("vid").isNotNull() & F.col("evt_time").isNotNull())
                .select("vid", "evt_time", F.col("code").isNotNull().cast("bigint").alias("error"), release.alias("release")))
    version = ["brand", "sw_version"]
    # counted per appliance first, so that no appliance is told apart twice
    per_appliance = (closest(messages, ["vid"], "evt_time", F.col("release"), "_now", own=True)
                     .groupBy(*[F.col(f"_now.{c}").alias(c) for c in version], "vid")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("error").alias("error")))
    return (per_appliance.groupBy(*version)
            .agg(F.count(F.lit(1)).alias("appliances"), F.sum("n").alias("messages"), F.sum("error").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("messages")))
