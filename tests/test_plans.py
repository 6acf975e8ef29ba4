"""Physical-plan checks: JVM-only evaluation, pruned scans, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from adlens.operators.joins import broadcast_if_small
from adlens.plans import geo, graph, identity, ingest, profiles, reports, tagging

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF", "MapInArrow")

JOBS = [reports.kpi_by_region, reports.kpi_by_region_sql, reports.kpi_by_media,
        reports.media_name_resolve, tagging.tag_keywords, tagging.tag_app,
        identity.user_all_ids, profiles.user_profiles, profiles.tags_merge,
        profiles.approx_audience_by_tag, geo.geo_cell_assign, geo.kpi_by_business_area,
        geo.poi_type_counts, geo.business_areas_extract, graph.identity_edges,
        graph.first_id_tag_sums, ingest.log_split_lines]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def _read_schemas(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", text) or re.findall(
        r"FileScan parquet [^\[]*\[([^\]]*)\]", text)


def test_report_scan_reads_only_used_columns(spark, sf0001):
    text = reports.kpi_by_region(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", text)
    assert scans
    cols = {re.sub(r"#\d+L?$", "", c.strip()) for c in scans[0].split(",")}
    assert cols == {"provincename", "cityname", "requestmode", "processnode", "iseffective",
                    "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"}


def test_dictionary_join_is_broadcast(spark, sf0001):
    plan = _plan(reports.kpi_by_media(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_broadcast_only_below_bound(spark):
    small = spark.range(10)
    big_bound = spark.range(100)
    assert "broadcast" in small.hint("broadcast")._jdf.queryExecution().logical().toString().lower()
    marked = broadcast_if_small(small, max_bytes=400)
    unmarked = broadcast_if_small(small, max_bytes=400, bound=big_bound)
    assert "broadcast" in marked._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in unmarked._jdf.queryExecution().logical().toString().lower()
