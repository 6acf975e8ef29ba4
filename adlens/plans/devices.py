"""Jobs on what devices do over time, who is behind them and which apps they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.identity import all_ids, primary_id
from adlens.functions.text import not_blank
from adlens.functions.times import clock_seconds, clock_time
from adlens.operators.affinity import frequent_sets
from adlens.operators.kpi import kpi_flag_columns
from adlens.operators.people import MAX_PARTNERS, people
from adlens.operators.visits import VISIT_GAP, latest_before, visits
from adlens.plans import duck as _duck
from adlens.plans.common import events


def timed_events(log: DataFrame, *columns) -> DataFrame:
    """(user_key, seconds, columns) of each event; either is null where unreadable.

    Both come out of one ``inline``. The optimizer then takes them as plain columns
    and doesn't copy their long expressions into every later filter.
    """
    read = F.struct(primary_id().alias("user_key"), clock_seconds("requestdate").alias("seconds"))
    return log.select(F.inline(F.array(read)), *columns)


def device_sessions(spark: SparkSession, base: str, gap: int = VISIT_GAP) -> DataFrame:
    """Each device's visits: events with pauses of at most ``gap`` seconds between them."""
    app = F.when(not_blank(F.col("appid")), F.col("appid")).alias("app")
    log = timed_events(events(spark, base), app, *kpi_flag_columns()).where("user_key IS NOT NULL AND seconds IS NOT NULL")
    return visits(log, gap).select("user_key", clock_time(F.col("start")).alias("visit_start"),
                                   clock_time(F.col("end")).alias("visit_end"), "events", "impressions", "clicks", "apps")


def click_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each click with the last impression of the same advertiser on its device."""
    log = timed_events(events(spark, base).where("iseffective = 1 AND requestmode IN (2, 3)"),
                       "advertisersid", "sessionid", "requestmode")
    usable = "user_key IS NOT NULL AND seconds IS NOT NULL"
    clicks = log.where("requestmode = 3").drop("requestmode")
    shown = log.where(f"requestmode = 2 AND {usable}").select(
        "user_key", "advertisersid", "seconds", F.col("sessionid").alias("impression_sessionid"))
    credited = latest_before(clicks.where(usable), shown, ["user_key", "advertisersid"], "impression_sessionid")
    # Clicks without device or time can't be credited; as one key they would meet in one task.
    rest = clicks.where(f"NOT ({usable})").withColumns(
        {"impression_sessionid": F.lit(None).cast("string"), "found_seconds": F.lit(None).cast("long")})
    return credited.unionByName(rest).select(
        "sessionid", "user_key", "advertisersid", "impression_sessionid",
        (F.col("seconds") - F.col("found_seconds")).alias("seconds_to_click"))


def person_clusters(spark: SparkSession, base: str, max_partners: int = MAX_PARTNERS) -> DataFrame:
    """Each device id with its person; ids that many devices share have none."""
    ids = events(spark, base).select(all_ids().alias("ids")).where(F.size("ids") > 0)
    return people(ids, max_partners)


def app_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Sets of apps that many devices use together, and how far that exceeds chance."""
    pairs = (events(spark, base).select(primary_id().alias("basket"), F.col("appid").alias("item"))
             .where(F.col("basket").isNotNull() & not_blank(F.col("item"))).distinct())
    return frequent_sets(pairs).select(F.col("items").alias("apps"), F.col("baskets").alias("devices"), "lift")


# DuckDB statements of the same results (see adlens.plans.duck).

TIMED_EVENTS_SQL = f"""timed AS (
  SELECT *, {_duck.PRIMARY_ID} AS user_key, CASE WHEN regexp_full_match(requestdate,
      '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_cast(replace(requestdate, '/', '-') AS TIMESTAMP) END AS t FROM ad_events)"""
DEVICE_VISITS_SQL = f"""
WITH {TIMED_EVENTS_SQL}, marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true)::INT AS begins
  FROM timed WHERE user_key IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY user_key ORDER BY t)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_key ORDER BY t) AS visit FROM marked)
SELECT user_key, min(t) AS visit_start, max(t) AS visit_end, count(*) AS events,
  count(*) FILTER (requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (requestmode = 3 AND iseffective = 1) AS clicks,
  count(DISTINCT appid) FILTER ({_duck.not_blank('appid')}) AS apps
FROM numbered GROUP BY user_key, visit
"""
CREDITED_CLICKS_SQL = f"""
WITH {TIMED_EVENTS_SQL}, shown AS (
  SELECT user_key, coalesce(advertisersid, 0) AS adv, t, min(sessionid) AS sessionid FROM timed
  WHERE requestmode = 2 AND iseffective = 1 AND user_key IS NOT NULL AND t IS NOT NULL GROUP BY ALL)
SELECT c.sessionid, c.user_key, c.adv AS advertisersid, s.sessionid AS impression_sessionid,
  date_diff('second', s.t, c.t) AS seconds_to_click
FROM (SELECT *, coalesce(advertisersid, 0) AS adv FROM timed WHERE requestmode = 3 AND iseffective = 1) c
ASOF LEFT JOIN shown s ON c.user_key = s.user_key AND c.adv = s.adv AND c.t >= s.t
"""
