"""Visits and click attribution: events of a device in the order of time.

One device may hold a third of all events (a placeholder id does), so no step
gathers a device's rows. Events are first reduced per device and short stretch
of time, which spreads any device over many tasks. Only these stretches, whose
number the length of the log bounds, are ordered per device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIT_GAP = 30 * 60
# Length in seconds of the stretches in which the latest impression is looked up first.
STRETCH = 60


def visits(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Split each device's events where more than ``gap`` seconds lie between two.

    Takes (user_key, seconds, app, impressions, clicks), ``app`` null where it
    doesn't count. Returns one row per visit: user_key, start, end, events,
    impressions, clicks and the number of different apps.
    """
    # Events in one stretch of at most ``gap`` seconds always share a visit.
    parts = (events.withColumn("part", F.floor(F.col("seconds") / max(1, gap))).groupBy("user_key", "part", "app")
             .agg(F.min("seconds").alias("start"), F.max("seconds").alias("end"), F.count(F.lit(1)).alias("events"),
                  F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    in_order = Window.partitionBy("user_key").orderBy("part")
    before = F.lag("end").over(in_order)
    begun = F.when(before.isNull() | (F.col("start") - before > gap), F.col("start"))
    stretches = (parts.groupBy("user_key", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                 .withColumn("begun", begun)
                 .select("user_key", "part", F.max("begun").over(in_order).alias("visit")))
    return (parts.join(stretches, ["user_key", "part"]).groupBy("user_key", "visit")
            .agg(F.max("end").alias("end"), *[F.sum(c).cast("long").alias(c) for c in ("events", "impressions", "clicks")],
                 F.count_distinct("app").alias("apps"))
            .withColumnRenamed("visit", "start"))


def latest_before(later: DataFrame, earlier: DataFrame, keys: list[str], value: str,
                  stretch: int = STRETCH) -> DataFrame:
    """``later`` with the latest row of ``earlier`` that has equal keys and is no later.

    Both have ``keys`` and ``seconds``. Adds ``value`` of the row found, the
    smallest where several share its time, and that time as ``found_seconds``;
    both are null where nothing fits.
    """
    part = F.floor(F.col("seconds") / stretch).alias("part")
    found = earlier.groupBy(*keys, "seconds").agg(F.min(value).alias(value)).select(
        *keys, part, F.struct("seconds", value).alias("found"))
    own = [c for c in later.columns if c not in keys]
    both = later.select(*keys, part, F.struct(*own).alias("row")).unionByName(found, allowMissingColumns=True)
    time = F.coalesce("found.seconds", "row.seconds")
    so_far = (Window.partitionBy(*keys, "part").orderBy(time, F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = both.withColumn("near", F.last("found", ignorenulls=True).over(so_far)).where("row IS NOT NULL")
    earlier_parts = (Window.partitionBy(*keys).orderBy("part")
                     .rowsBetween(Window.unboundedPreceding, -1))
    carried = (both.groupBy(*keys, "part").agg(F.max("found").alias("found"))
               .select(*keys, "part", F.last("found", ignorenulls=True).over(earlier_parts).alias("far")))
    return (near.join(carried, [*keys, "part"], "left")
            .withColumn("found", F.coalesce("near", "far"))
            .select(*keys, "row.*", F.col("found")[value].alias(value), F.col("found.seconds").alias("found_seconds")))
