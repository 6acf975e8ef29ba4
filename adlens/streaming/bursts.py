"""Alarms on devices that click ads in bursts, over a log stream.

Clicks are grouped per device in windows of twice the span, one span apart, so
each click lies in the later half of exactly one window, together with all
clicks that can count towards its burst. A late click changes only those
windows. The streaming state holds a window's clicks until the watermark says
that they are too old to matter.

A click is counted once however often its row is repeated: the state keeps a
hash of the row. The state of one device and window is one row. That is the
bound on what a single device may do: its clicks within two spans must fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.times import DAY, clock_date, clock_time
from adlens.plans.devices import TIMED_EVENTS_SQL, timed_events
from adlens.sources.tables import table_path
from adlens.streaming.changelog import KeyedChangeLog
from adlens.streaming.jobs import log_stream, run_until_caught_up, state_paths

BURST_CLICKS = 5
BURST_SPAN = 60 * 60
LATENESS = "30 days"
ALARM = "day long, first long, peak long"


def row_hash(columns: list[str]) -> Column:
    """96 bits that tell rows apart, nulls included."""
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in columns]
    return F.struct(F.xxhash64(*cells).alias("a"), F.hash(*cells).alias("b"))


def bursts(times: np.ndarray, offsets: np.ndarray, begins: np.ndarray, limit: int, span: int) -> list[list[dict]]:
    """Per row: each day's first alarm and highest count, of clicks from ``begins`` on.

    ``times`` holds the sorted click times of all rows, and ``offsets`` where
    each row's begin.
    """
    row = np.repeat(np.arange(len(begins)), np.diff(offsets))
    # Rows are set far apart, so one search serves all of them.
    placed = (row << 40) + times
    counts = np.searchsorted(placed, placed, "right") - np.searchsorted(placed, placed - span, "right")
    alarms: list[list[dict]] = [[] for _ in begins]
    for at in np.flatnonzero((counts >= limit) & (times >= begins[row])).tolist():
        own, day, count = alarms[row[at]], int(times[at]) // DAY, int(counts[at])
        if own and own[-1]["day"] == day:
            own[-1]["peak"] = max(own[-1]["peak"], count)
        else:
            own.append({"day": day, "first": int(times[at]), "peak": count})
    return alarms


def alarms_in(limit: int, span: int):
    """A column function from sorted click times, and where the later half begins, to alarms."""

    @F.arrow_udf(f"array<struct<{ALARM.replace(' ', ':').replace(',:', ',')}>>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("day", pa.int64()), ("first", pa.int64()), ("peak", pa.int64())]))
        for times, begins in batches:
            offsets = np.append(0, np.cumsum(times.value_lengths().to_numpy(zero_copy_only=False)))
            yield pa.array(bursts(times.flatten().to_numpy(), offsets, begins.to_numpy(), limit, span), kind)

    return found


def burst_updates(stream: DataFrame, limit: int = BURST_CLICKS, span: int = BURST_SPAN,
                  lateness: str = LATENESS) -> DataFrame:
    """Alarms of every device and window that new clicks change."""
    clicks = (stream.where("requestmode = 3 AND iseffective = 1")
              .transform(timed_events, row_hash(stream.columns).alias("row"))
              .where("user_key IS NOT NULL AND seconds IS NOT NULL")
              .withColumn("at", F.timestamp_seconds("seconds")).withWatermark("at", lateness))
    window = F.window("at", f"{2 * span} seconds", f"{span} seconds")
    held = clicks.groupBy("user_key", window).agg(F.collect_set(F.struct("seconds", "row")).alias("clicks"))
    times = F.array_sort(F.transform("clicks", lambda c: c["seconds"]))
    begins = F.unix_seconds("window.start") + span
    return (held.select("user_key", begins.alias("begins"), alarms_in(limit, span)(times, begins).alias("alarms"))
            .select("user_key", "begins", F.inline("alarms")))


def invalid_traffic_stream(spark: SparkSession, base: str, state: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Devices with bursts of clicks: per day the first alarm and the highest count.

    A click is an alarm if its device clicked at least five times within the
    hour up to it. A later run with the same ``state`` goes on where this one ended.
    """
    checkpoint, table = state_paths(spark, "invalid_traffic_stream", state)
    sink = KeyedChangeLog(table, ["user_key", "begins", "day"])
    stream = log_stream(spark, table_path(base, "ad_events"), files_per_batch)
    run_until_caught_up(burst_updates(stream), sink, checkpoint)
    alarms = sink.current(spark, f"user_key string, begins long, {ALARM}")
    return (alarms.groupBy("user_key", clock_date(F.col("day") * DAY).alias("day"))
            .agg(clock_time(F.min("first")).alias("first_alarm"), F.max("peak").alias("peak_clicks")))


# DuckDB statement of the same result (see adlens.plans.duck).

CLICK_BURSTS_SQL = f"""
WITH {TIMED_EVENTS_SQL}, clicks AS (
  SELECT DISTINCT * FROM timed
  WHERE requestmode = 3 AND iseffective = 1 AND user_key IS NOT NULL AND t IS NOT NULL
), counted AS (
  SELECT user_key, t, count(*) OVER (PARTITION BY user_key ORDER BY t
    RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW) AS n FROM clicks)
SELECT user_key, t::DATE AS day, min(t) AS first_alarm, max(n) AS peak_clicks
FROM counted WHERE n >= {BURST_CLICKS} GROUP BY 1, 2
"""
