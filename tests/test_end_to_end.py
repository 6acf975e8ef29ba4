"""Jobs end to end on a small set of made-up tables written to a fresh folder."""

from __future__ import annotations

import pytest

from adlens.plans import graph, profiles, reports
from adlens.schema import LOG_SCHEMA
from adlens.session import fresh_path


def _event(**fields):
    row = {}
    for f in LOG_SCHEMA.fields:
        kind = f.dataType.simpleString()
        row[f.name] = "" if kind == "string" else (0 if kind == "int" else 0.0)
    row.update(fields)
    return tuple(row[f.name] for f in LOG_SCHEMA.fields)


@pytest.fixture(scope="module")
def base(spark):
    # Made-up events, dictionary and stop words for the tagging and id rules.
    folder = fresh_path(spark, "test-e2e-tables")
    events = [
        _event(sessionid="s1", appname="Mail", appid="a1", idfa="f", androidid="a",
               keywords="tv|the|news|news|ninechars", client=9, networkmannername="WIFI",
               provincename="P", cityname="C", adspacetype=3),
        _event(sessionid="s2", appname="未知", appid="a1", imei="Aa", client=1,
               networkmannername="Wifi", ispname="移动"),
        _event(sessionid="s3", appname=" ", appid="a1", imei="BB"),
        _event(sessionid="s4", appname="", appid="a9", imei=" "),
        _event(sessionid="s5", appname="其他", appid="zz", mac="m1", androidid="a"),
    ]
    spark.createDataFrame(events, LOG_SCHEMA).write.parquet(f"{folder}/ad_events.parquet")
    spark.createDataFrame([(1, "1\tNews\tcom.a\tcat\ta1\turl")], "line_no long, line string") \
        .write.parquet(f"{folder}/app_dict_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{folder}/stop_words.parquet")
    spark.createDataFrame([], "geohash string, areas string").write.parquet(f"{folder}/geo_cache.parquet")
    spark.createDataFrame([], "geohash string, fetched_at timestamp, body string") \
        .write.parquet(f"{folder}/geocode_responses.parquet")
    return folder


def test_user_profiles(spark, base):
    got = {r.user_key: dict(r.tags) for r in profiles.user_profiles(spark, base).collect()}
    assert set(got) == {"AD: a", "IM: Aa", "IM: BB", "MC: m1"}
    s1 = got["AD: a"]
    assert s1["Knews"] == 2 and "Kthe" not in s1 and "Ktv" not in s1 and "Kninechars" not in s1
    assert s1["APPMail"] == 1 and s1["其他 D00010004"] == 1 and s1["D00020005"] == 1
    assert s1["ZPP"] == 1 and s1["ZCC"] == 1 and s1["LC03"] == 1 and s1["CN0"] == 1
    assert got["IM: Aa"]["APP未知"] == 1 and got["IM: Aa"][" Andriod D00010001"] == 1
    assert got["IM: BB"]["APPNews"] == 1


def test_media_report_resolves_placeholders(spark, base):
    got = {r.appname: r.raw_requests for r in reports.kpi_by_media(spark, base).collect()}
    assert set(got) == {"Mail", "News", " ", ""}


def test_shared_id_merges_devices(spark, base):
    labels = {r.id: r.component for r in graph.connected_components(spark, base).collect()}
    assert labels["ID: f"] == labels["AD: a"] == labels["MC: m1"]
    assert labels["IM: Aa"] != labels["IM: BB"]
    unified = {r.user_key: dict(r.tags) for r in graph.unified_profiles(spark, base).collect()}
    merged = unified[labels["AD: a"]]
    assert merged["AD: a"] == 0 and merged["MC: m1"] == 0 and merged["ID: f"] == 0
    assert merged["Knews"] == 2 and "CN0" not in merged
