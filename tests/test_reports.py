"""KPI and count reports against DuckDB statements and hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from adlens.functions.log import clean_log
from adlens.operators.kpi import kpi_report
from adlens.plans import reports
from tests.oracle import assert_same, duckdb_over

CASES = [
    ("kpi_by_region", reports.FUNNEL_KPIS_BY_REGION_SQL),
    ("kpi_by_region_sql", reports.SQL_RULE_KPIS_BY_REGION_SQL),
    ("kpi_by_device_type", reports.FUNNEL_KPIS_BY_DEVICE_TYPE_SQL),
    ("kpi_by_isp", reports.FUNNEL_KPIS_BY_ISP_SQL),
    ("kpi_by_network", reports.FUNNEL_KPIS_BY_NETWORK_SQL),
    ("kpi_by_os", reports.FUNNEL_KPIS_BY_OS_SQL),
    ("region_counts", reports.REGION_COUNTS_SQL),
    ("event_kpi_flags", reports.EVENT_FUNNEL_FLAGS_SQL),
    ("media_name_resolve", reports.MEDIA_NAMES_RESOLVED_SQL),
    ("kpi_by_media", reports.FUNNEL_KPIS_BY_MEDIA_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, name, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(getattr(reports, name)(spark, base), duckdb_over(base), sql)


def _kpi_rows():
    # Eight rows of one group that tell the two rule sets apart.
    cols = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
            "adorderid", "winprice", "adpayment"]
    data = [
        (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
        (1, 2, 1, 1, 1, 0, 0, 0.0, 0.0),
        (1, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0),
        (1, 4, 1, 1, 0, 1, 7, 4000.0, 3000.0),
        (2, 0, 1, 1, 1, 1, 0, 8000.0, 5000.0),
        (3, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
        (2, 0, 0, 1, 1, 1, 7, 16000.0, 9000.0),
        (2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
    ]
    return [Row(g="x", **dict(zip(cols, r))) for r in data]


def test_rule_sets_differ_as_specified(spark):
    df = spark.createDataFrame(_kpi_rows())
    funnel = kpi_report(df, ["g"], "funnel").collect()[0]
    loose = kpi_report(df, ["g"], "sql").collect()[0]
    assert [funnel[k] for k in funnel.asDict() if k != "g"] == [3, 2, 1, 2, 1, 3, 1, 2.0, 1.0]
    assert [loose[k] for k in loose.asDict() if k != "g"] == [4, 3, 1, 2, 1, 3, 2, 14.0, 9.0]


def test_null_numbers_count_as_zero(spark):
    df = spark.createDataFrame(
        [("p", None, 1, None, 1, 1, 1, 1, 7, None, None)],
        "provincename string, cityname string, requestmode int, processnode int, iseffective int, "
        "isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double")
    out = kpi_report(clean_log(df), ["provincename", "cityname"]).collect()
    assert len(out) == 1
    row = out[0]
    assert row["cityname"] == "" and row["raw_requests"] == 0 and row["wins"] == 1
    assert row["ad_spend"] == 0.0 and row["ad_cost"] == 0.0
