"""Jobs that store reports as files and return what they read back.

Each writes to a new location under the shared work folder. Readers use an
explicit schema, so partition values such as '' or '007' come back as the
text they were, not as nulls or numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.kpi import KPI_COLUMNS, region_counts as count_regions
from adlens.plans.common import events
from adlens.plans.reports import (FUNNEL_KPIS_BY_DEVICE_TYPE_SQL, FUNNEL_KPIS_BY_MEDIA_SQL,
                                  kpi_by_device_type, kpi_by_media)
from adlens.session import ensure_checkpoint_dir, fresh_path
from adlens.sinks.files import csv_line, tuple_line, write_json, write_lines

REGION_COUNT_SCHEMA = "provincename string, cityname string, cnt bigint"
_KPI_DOUBLES = ", ".join(f"{k} double" for k in KPI_COLUMNS)


def region_counts_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Event counts per province and city, stored as JSON lines."""
    target = out or fresh_path(spark, "region_counts_json")
    write_json(count_regions(events(spark, base)), target)
    return spark.read.schema(REGION_COUNT_SCHEMA).json(target)


def region_counts_json_partitioned(spark: SparkSession, base: str,
                                   out: str | None = None) -> DataFrame:
    """Counts stored as JSON in one directory per province and city.

    Spark stores an empty partition value as its default-partition marker and
    reads it back as null; the log never holds null names (null text counts
    as ''), so read-back nulls are turned back into ''.
    """
    target = out or fresh_path(spark, "region_counts_by_dir")
    write_json(count_regions(events(spark, base)), target,
               partition_by=["provincename", "cityname"])
    back = spark.read.schema("cnt bigint, provincename string, cityname string").json(target)
    return back.select(F.coalesce("provincename", F.lit("")).alias("provincename"),
                       F.coalesce("cityname", F.lit("")).alias("cityname"), "cnt")


def read_tuple_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse '(province,city,cnt)' lines: first field, the rest, last field.

    Rows end at a line end after a parenthesis, so names may hold line ends.
    """
    m = r"(?s)^\(([^,]*),(.*),([^,)]*)\)?\z"
    v = F.col("value")
    return spark.read.text(path, lineSep=")\n").select(
        F.regexp_extract(v, m, 1).alias("provincename"),
        F.regexp_extract(v, m, 2).alias("cityname"),
        F.regexp_extract(v, m, 3).cast("long").alias("cnt"))


def region_counts_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    target = out or fresh_path(spark, "region_counts_text")
    counts = count_regions(events(spark, base))
    write_lines(counts.select(tuple_line(["provincename", "cityname", "cnt"])), target)
    return read_tuple_lines(spark, target)


def read_report_lines(spark: SparkSession, path: str, key: str, key_type: str) -> DataFrame:
    """Parse 'key,v1,...,v9' lines: the last nine fields are numbers, the rest is the key."""
    parts = F.split(F.col("value"), ",", -1)
    n = F.size(parts)
    key_text = F.array_join(F.slice(parts, F.lit(1), n - 9), ",")
    vals = F.slice(parts, n - 8, F.lit(9))
    return (spark.read.text(path, lineSep="\n")
            .select(key_text.cast(key_type).alias(key),
                    *[F.get(vals, i).cast("double").alias(k) for i, k in enumerate(KPI_COLUMNS)]))


def media_report_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The per-app KPI report as one headerless text file."""
    target = out or fresh_path(spark, "media_report")
    report = kpi_by_media(spark, base)
    write_lines(report.select(csv_line(["appname"], KPI_COLUMNS)), target, single_file=True)
    return read_report_lines(spark, target, "appname", "string")


def device_report_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The per-device-type KPI report as one headerless text file."""
    target = out or fresh_path(spark, "device_report")
    report = kpi_by_device_type(spark, base)
    write_lines(report.select(csv_line(["devicetype"], KPI_COLUMNS)), target, single_file=True)
    return read_report_lines(spark, target, "devicetype", "int")


def kept_kpi_by_media(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``kpi_by_media``, also written as headerless text lines (to ``out``)."""
    return keep_report(spark, kpi_by_media(spark, base), "appname", out or fresh_path(spark, "media_report"))


def kept_kpi_by_device_type(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``kpi_by_device_type``, also written as headerless text lines (to ``out``)."""
    return keep_report(spark, kpi_by_device_type(spark, base), "devicetype", out or fresh_path(spark, "device_report"))


def keep_report(spark: SparkSession, report: DataFrame, key: str, out: str) -> DataFrame:
    """Write a report's lines and return its rows; it is computed once for both."""
    ensure_checkpoint_dir(spark)
    report = report.checkpoint()
    write_lines(report.select(csv_line([key], KPI_COLUMNS)), out, single_file=True)
    return report


# DuckDB statements of what the files read back as (see adlens.plans.duck).

_KPI_AS_DOUBLES_SQL = ", ".join(f"{k}::DOUBLE AS {k}" for k in KPI_COLUMNS)
MEDIA_REPORT_LINES_SQL = f"SELECT appname, {_KPI_AS_DOUBLES_SQL} FROM ({FUNNEL_KPIS_BY_MEDIA_SQL})"
DEVICE_REPORT_LINES_SQL = (f"SELECT devicetype, {_KPI_AS_DOUBLES_SQL} "
                           f"FROM ({FUNNEL_KPIS_BY_DEVICE_TYPE_SQL})")
