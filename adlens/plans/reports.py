"""KPI and count reports over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.joins import broadcast_if_small
from adlens.operators.kpi import KPI_COLUMNS, kpi_flags, kpi_report, region_counts as count_regions, sum_kpis
from adlens.plans import duck as _duck
from adlens.plans.common import dictionary, dictionary_lines, events

REGION = ["provincename", "cityname"]

# Placeholder app names that the media report replaces with the dictionary name.
PLACEHOLDER_APP_NAMES = ["未知", "其他"]


def kpi_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Funnel KPIs per province and city."""
    return kpi_report(events(spark, base), REGION, "funnel")


# The looser SQL-rule report, as Spark SQL over the log passed in as {log}.
KPI_BY_REGION_SQL_RULES = """
SELECT provincename, cityname,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid != 0
           THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
           THEN winprice / 1000.0 ELSE 0.0 END), 0.0) AS ad_spend,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
           THEN adpayment / 1000.0 ELSE 0.0 END), 0.0) AS ad_cost
FROM {log}
GROUP BY provincename, cityname
"""


def kpi_by_region_sql(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per province and city under the SQL-job rules, run as Spark SQL."""
    return spark.sql(KPI_BY_REGION_SQL_RULES, log=events(spark, base))


def kpi_by_device_type(spark: SparkSession, base: str) -> DataFrame:
    return kpi_report(events(spark, base), ["devicetype"])


def kpi_cube(spark: SparkSession, base: str) -> DataFrame:
    """Funnel KPIs by region, device type and network, with every subtotal.

    A column that a row totals over is null. The log is summed once at the finest
    level, and the subtotals are built from those few rows.
    """
    keys = ["provincename", "cityname", "devicetype", "networkmannername"]
    region, device, network = [keys[:2], keys[:1], []], [keys[2:3], []], [keys[3:], []]
    levels = [[F.col(c) for c in r + d + n] for r in region for d in device for n in network]
    finest = kpi_report(events(spark, base), keys)
    return finest.groupingSets(levels, *keys).agg(*sum_kpis()).select(*keys, *KPI_COLUMNS)


def kpi_by_isp(spark: SparkSession, base: str) -> DataFrame:
    return kpi_report(events(spark, base), ["ispname"])


def kpi_by_network(spark: SparkSession, base: str) -> DataFrame:
    return kpi_report(events(spark, base), ["networkmannername"])


def kpi_by_os(spark: SparkSession, base: str) -> DataFrame:
    return kpi_report(events(spark, base), ["client"])


def region_counts(spark: SparkSession, base: str) -> DataFrame:
    return count_regions(events(spark, base))


def event_kpi_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each event's own funnel KPI contributions, before grouping."""
    return kpi_flags(events(spark, base), ["sessionid"])


def resolve_media_names(log: DataFrame, dict_: DataFrame,
                        bound: DataFrame | None = None) -> DataFrame:
    """Replace placeholder app names by the dictionary name; drop unresolved rows.

    The dictionary is a bounded side table and is broadcast after a size
    check, so the hot app ids never meet in one shuffle partition.
    """
    d = broadcast_if_small(dict_.select("appid", F.col("appname").alias("dict_name")), bound=bound)
    joined = log.join(d, "appid", "left")
    placeholder = F.col("appname").isin(*PLACEHOLDER_APP_NAMES)
    return (joined.where(~placeholder | F.col("dict_name").isNotNull())
            .withColumn("appname", F.when(placeholder, F.col("dict_name"))
                        .otherwise(F.col("appname")))
            .drop("dict_name"))


def media_name_resolve(spark: SparkSession, base: str) -> DataFrame:
    log = events(spark, base).select("sessionid", "appid", "appname")
    resolved = resolve_media_names(log, dictionary(spark, base, "whitespace_drop_trailing"),
                                   dictionary_lines(spark, base))
    return resolved.select("sessionid", "appid", "appname")


def kpi_by_media(spark: SparkSession, base: str) -> DataFrame:
    """Funnel KPIs per app name, placeholder names filled from the dictionary."""
    resolved = resolve_media_names(events(spark, base),
                                   dictionary(spark, base, "whitespace_drop_trailing"),
                                   dictionary_lines(spark, base))
    return kpi_report(resolved, ["appname"])


# DuckDB statements of the same results, over the stored tables as views.
# The tests compare each job with its statement.

_EVENTS_TEXT_CLEANED = """(SELECT * REPLACE (coalesce(provincename, '') AS provincename,
  coalesce(cityname, '') AS cityname, coalesce(ispname, '') AS ispname,
  coalesce(networkmannername, '') AS networkmannername, coalesce(devicetype, 0) AS devicetype,
  coalesce(client, 0) AS client) FROM ad_events)"""

FUNNEL_KPIS_BY_REGION_SQL = _duck.funnel_kpis(_EVENTS_TEXT_CLEANED, ["provincename", "cityname"])
FUNNEL_KPIS_BY_DEVICE_TYPE_SQL = _duck.funnel_kpis(_EVENTS_TEXT_CLEANED, ["devicetype"])
FUNNEL_KPI_CUBE_SQL = _duck.funnel_kpis(
    _EVENTS_TEXT_CLEANED, ["provincename", "cityname", "devicetype", "networkmannername"]).replace(
    "GROUP BY provincename, cityname, devicetype, networkmannername",
    "GROUP BY GROUPING SETS ((provincename, cityname), (provincename), ()), CUBE (devicetype), CUBE (networkmannername)")
FUNNEL_KPIS_BY_ISP_SQL = _duck.funnel_kpis(_EVENTS_TEXT_CLEANED, ["ispname"])
FUNNEL_KPIS_BY_NETWORK_SQL = _duck.funnel_kpis(_EVENTS_TEXT_CLEANED, ["networkmannername"])
FUNNEL_KPIS_BY_OS_SQL = _duck.funnel_kpis(_EVENTS_TEXT_CLEANED, ["client"])

SQL_RULE_KPIS_BY_REGION_SQL = """
WITH e AS (
  SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
    coalesce(requestmode, 0) AS rm, coalesce(processnode, 0) AS pn,
    coalesce(iseffective, 0) AS eff, coalesce(isbilling, 0) AS bil,
    coalesce(isbid, 0) AS bid, coalesce(iswin, 0) AS win,
    coalesce(adorderid, 0) AS ord, coalesce(winprice, 0.0) AS wp, coalesce(adpayment, 0.0) AS pay
  FROM ad_events
)
SELECT provincename, cityname,
  sum(CASE WHEN rm = 1 AND pn >= 1 THEN 1 ELSE 0 END)::BIGINT AS raw_requests,
  sum(CASE WHEN rm = 1 AND pn >= 2 THEN 1 ELSE 0 END)::BIGINT AS valid_requests,
  sum(CASE WHEN rm = 1 AND pn = 3 THEN 1 ELSE 0 END)::BIGINT AS ad_requests,
  sum(CASE WHEN rm = 2 AND eff = 1 THEN 1 ELSE 0 END)::BIGINT AS impressions,
  sum(CASE WHEN rm = 3 AND eff = 1 THEN 1 ELSE 0 END)::BIGINT AS clicks,
  sum(CASE WHEN eff = 1 AND bil = 1 AND bid = 1 THEN 1 ELSE 0 END)::BIGINT AS bids,
  sum(CASE WHEN eff = 1 AND bil = 1 AND win = 1 AND ord != 0 THEN 1 ELSE 0 END)::BIGINT AS wins,
  sum(CASE WHEN eff = 1 AND bil = 1 AND win = 1 THEN wp / 1000.0 ELSE 0.0 END)::DOUBLE AS ad_spend,
  sum(CASE WHEN eff = 1 AND bil = 1 AND win = 1 THEN pay / 1000.0 ELSE 0.0 END)::DOUBLE AS ad_cost
FROM e GROUP BY provincename, cityname
"""

REGION_COUNTS_SQL = """
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  count(*)::BIGINT AS cnt
FROM ad_events GROUP BY 1, 2
"""

EVENT_FUNNEL_FLAGS_SQL = """
WITH e AS (
  SELECT sessionid,
    coalesce(requestmode, 0) AS rm, coalesce(processnode, 0) AS pn,
    coalesce(iseffective, 0) AS eff, coalesce(isbilling, 0) AS bil,
    coalesce(isbid, 0) AS bid, coalesce(iswin, 0) AS win,
    coalesce(adorderid, 0) AS ord, coalesce(winprice, 0.0) AS wp, coalesce(adpayment, 0.0) AS pay
  FROM ad_events
), f AS (SELECT *, (eff = 1 AND bil = 1 AND bid = 1 AND win = 1 AND ord != 0) AS is_win FROM e)
SELECT sessionid,
  (CASE WHEN rm = 1 AND pn IN (1, 2, 3) THEN 1 ELSE 0 END)::BIGINT AS raw_requests,
  (CASE WHEN rm = 1 AND pn IN (2, 3) THEN 1 ELSE 0 END)::BIGINT AS valid_requests,
  (CASE WHEN rm = 1 AND pn = 3 THEN 1 ELSE 0 END)::BIGINT AS ad_requests,
  (CASE WHEN rm = 2 AND eff = 1 THEN 1 ELSE 0 END)::BIGINT AS impressions,
  (CASE WHEN rm = 3 AND eff = 1 THEN 1 ELSE 0 END)::BIGINT AS clicks,
  (CASE WHEN eff = 1 AND bil = 1 AND bid = 1 THEN 1 ELSE 0 END)::BIGINT AS bids,
  (CASE WHEN is_win THEN 1 ELSE 0 END)::BIGINT AS wins,
  (CASE WHEN is_win THEN wp / 1000.0 ELSE 0.0 END)::DOUBLE AS ad_spend,
  (CASE WHEN is_win THEN pay / 1000.0 ELSE 0.0 END)::DOUBLE AS ad_cost
FROM f
"""

# The dictionary as the media report reads it: white-space split, trailing
# empty fields dropped, at least five fields, the last line per id wins.
_MEDIA_DICTIONARY_SQL = r"""
dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT line_no,
          string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') AS f
        FROM app_dict_lines)
  WHERE len(f) >= 5 GROUP BY 1
)"""

MEDIA_NAMES_RESOLVED_SQL = f"""
WITH {_MEDIA_DICTIONARY_SQL},
e AS (SELECT sessionid, coalesce(appid, '') AS appid, coalesce(appname, '') AS appname FROM ad_events)
SELECT e.sessionid, e.appid,
  CASE WHEN e.appname IN ('未知', '其他') THEN d.dict_name ELSE e.appname END AS appname
FROM e LEFT JOIN dict d ON e.appid = d.appid
WHERE e.appname NOT IN ('未知', '其他') OR d.dict_name IS NOT NULL
"""

_MEDIA_RESOLVED_EVENTS_SQL = f"""(
WITH {_MEDIA_DICTIONARY_SQL},
e AS (SELECT * REPLACE (coalesce(appid, '') AS appid, coalesce(appname, '') AS appname) FROM ad_events)
SELECT e.* REPLACE (CASE WHEN e.appname IN ('未知', '其他') THEN d.dict_name ELSE e.appname END AS appname)
FROM e LEFT JOIN dict d ON e.appid = d.appid
WHERE e.appname NOT IN ('未知', '其他') OR d.dict_name IS NOT NULL)"""

FUNNEL_KPIS_BY_MEDIA_SQL = _duck.funnel_kpis(_MEDIA_RESOLVED_EVENTS_SQL, ["appname"])
