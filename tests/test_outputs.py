"""Report files: written, read back, and equal to the reports."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from adlens.plans import outputs, reports
from adlens.session import fresh_path
from tests.oracle import assert_same, duckdb_over

CASES = [
    (outputs.region_counts_json, reports.REGION_COUNTS_SQL),
    (outputs.region_counts_json_partitioned, reports.REGION_COUNTS_SQL),
    (outputs.region_counts_text, reports.REGION_COUNTS_SQL),
    (outputs.media_report_text, outputs.MEDIA_REPORT_LINES_SQL),
    (outputs.device_report_text, outputs.DEVICE_REPORT_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_report_reads_back(spark, job, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, base), duckdb_over(base), sql)


def test_text_report_is_one_file(spark, sf0001):
    out = fresh_path(spark, "test-media")
    outputs.media_report_text(spark, sf0001, out=out).count()
    assert len(glob.glob(out.replace("file:", "") + "/part-*")) == 1


def test_partition_values_round_trip(spark):
    # Made-up names, including empty, blank, numeric-looking and slash-holding ones.
    rows = [("", "", 1), (" ", "a/b", 2), ("007", "x=y", 3), ("P", " ", 4)]
    df = spark.createDataFrame(rows, outputs.REGION_COUNT_SCHEMA)
    out = fresh_path(spark, "test-json-dirs")
    from adlens.sinks.files import write_json
    write_json(df, out, partition_by=["provincename", "cityname"])
    back = spark.read.schema("cnt bigint, provincename string, cityname string").json(out).select(
        F.coalesce("provincename", F.lit("")).alias("provincename"),
        F.coalesce("cityname", F.lit("")).alias("cityname"), "cnt")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_kpi_table_columns_bind_by_name(spark):
    from adlens.operators.kpi import KPI_COLUMNS
    from adlens.sinks.jdbc import kpi_table_rows
    values = dict(zip(KPI_COLUMNS, [10, 9, 8, 7, 6, 5, 4, 3.5, 2.5]))
    df = spark.createDataFrame([("P", "C", *values.values())],
                               "provincename string, cityname string, " + ", ".join(
                                   f"{k} {'double' if k in ('ad_spend', 'ad_cost') else 'bigint'}"
                                   for k in KPI_COLUMNS))
    row = kpi_table_rows(df, ["provincename", "cityname"]).collect()[0].asDict()
    assert row == {"provincename": "P", "cityname": "C", "requestcnt": 10.0, "iseffecnt": 9.0,
                   "adrequest": 8.0, "isbillingcnt": 5.0, "successbid": 4.0, "showcnt": 7.0,
                   "clickcnt": 6.0, "adcost": 3.5, "adpay": 2.5}


def test_names_with_line_ends_keep_their_rows(spark):
    # Made-up names with every kind of line end, parentheses and commas.
    rows = [("P", "a\rb", 1), ("P", "a\nb", 2), ("P\r\n", "(x),\n(y", 3), ("", "\u2028,\n", 4), ("Q", "", 5)]
    out = fresh_path(spark, "test-line-ends")
    table = spark.createDataFrame(rows, outputs.REGION_COUNT_SCHEMA)
    outputs.write_lines(table.select(outputs.tuple_line(table.columns)), out)
    assert sorted(map(tuple, outputs.read_tuple_lines(spark, out).collect())) == sorted(rows)


@pytest.mark.parametrize("job,plain,key", [(outputs.kept_kpi_by_media, reports.kpi_by_media, "appname"),
                                           (outputs.kept_kpi_by_device_type, reports.kpi_by_device_type, "devicetype")])
def test_kept_reports_are_returned_and_written(spark, odd, job, plain, key):
    out = fresh_path(spark, "test-kept")
    rows = {r[0]: tuple(r) for r in job(spark, odd, out).collect()}
    assert {r[0]: tuple(r) for r in plain(spark, odd).collect()}.keys() == rows.keys()
    kind = "int" if key == "devicetype" else "string"
    written = {r[0]: tuple(r) for r in outputs.read_report_lines(spark, out, key, kind).collect()}
    assert written == rows
