"""Tag, id and profile jobs against DuckDB statements and hand-made rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from adlens.operators.profiles import busy_keys, deal_by_key, sum_tag_weights
from adlens.session import fresh_path
from adlens.plans import identity, profiles, tagging
from tests.oracle import assert_same, duckdb_over

CASES = [
    (tagging.tag_ad_slot, tagging.AD_SLOT_TAGS_SQL),
    (tagging.tag_app, tagging.APP_TAGS_SQL),
    (tagging.tag_app_stored, tagging.APP_TAGS_FROM_CATALOG_SQL),
    (tagging.tag_channel, tagging.CHANNEL_TAGS_SQL),
    (tagging.tag_device_os, tagging.DEVICE_OS_TAGS_SQL),
    (tagging.tag_device_network, tagging.DEVICE_NETWORK_TAGS_SQL),
    (tagging.tag_device_carrier, tagging.DEVICE_CARRIER_TAGS_SQL),
    (tagging.tag_keywords, tagging.KEYWORD_TAGS_SQL),
    (tagging.tag_region, tagging.REGION_TAGS_SQL),
    (tagging.tag_custom, tagging.DEFAULT_CUSTOM_TAGS_SQL),
    (identity.user_primary_id, identity.PRIMARY_USER_KEYS_SQL),
    (identity.user_all_ids, identity.ALL_USER_IDS_SQL),
    (profiles.user_profiles, profiles.USER_PROFILES_SQL),
    (profiles.user_profiles_stored_dict, profiles.USER_PROFILES_STORED_DICT_SQL),
    (profiles.profile_serialize, profiles.SERIALIZED_PROFILES_SQL),
    (profiles.tag_audience_sizes, profiles.TAG_AUDIENCE_SIZES_SQL),
    (profiles.tags_merge, profiles.MERGED_STORED_TAGS_SQL),
    (profiles.profile_store_upsert, profiles.PROFILE_STORE_AFTER_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, job, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, base), duckdb_over(base), sql)


@pytest.mark.parametrize("job,sql,keys", [
    (profiles.approx_audience_by_tag, profiles.EXACT_AUDIENCE_BY_TAG_SQL, ["tag"]),
    (profiles.approx_distinct_devices_by_region, profiles.EXACT_DISTINCT_USERS_BY_REGION_SQL,
     ["provincename", "cityname"]),
])
def test_estimates_within_five_percent(spark, job, sql, keys, sf001):
    got = {tuple(r[k] for k in keys): r["users_estimate"] for r in job(spark, sf001).collect()}
    con = duckdb_over(sf001)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = {tuple(dict(zip(names, r))[k] for k in keys): dict(zip(names, r))["users_estimate"]
            for r in res.fetchall()}
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)


def test_tag_rules_on_made_up_rows(spark):
    from pyspark.sql import functions as F
    from adlens.functions.log import clean_log
    from adlens.operators import tags as T
    rows = [
        # sessionid, adspacetype, adspacetypename, client, network, isp, keywords, province, city
        ("s1", 3, "banner", 1, "Wifi", "移动", "tv|the|news|news|ninechars", "P", "C"),
        ("s2", 12, " ", 9, "WIFI", "", "", "", "　"),
        ("s3", 123, None, None, None, None, None, None, None),
        ("s4", -1, "\t", 2, "4G", "电信", "abc", "Q", " "),
    ]
    df = spark.createDataFrame(rows, "sessionid string, adspacetype int, adspacetypename string, "
                               "client int, networkmannername string, ispname string, "
                               "keywords string, provincename string, cityname string")
    stop = spark.createDataFrame([("the",)], "word string")
    rules = [T.ad_slot_rule(), T.device_os_rule(), T.device_network_rule(),
             T.device_carrier_rule(), T.keyword_rule(), T.region_rule()]
    out = T.tag_rows(clean_log(df), ["sessionid"], rules, stop)
    got = sorted((r.sessionid, r.tag) for r in out.collect())
    want = sorted([
        ("s1", "LC03"), ("s1", "LNbanner"), ("s1", " Andriod D00010001"), ("s1", "D00020001"),
        ("s1", "D00030001"), ("s1", "Knews"), ("s1", "Knews"), ("s1", "ZPP"), ("s1", "ZCC"),
        ("s2", "LC12"), ("s2", "其他 D00010004"), ("s2", "D00020005"), ("s2", "D00030004"),
        ("s3", "LC123"), ("s3", "其他 D00010004"), ("s3", "D00020005"), ("s3", "D00030004"),
        ("s4", "LC0-1"), ("s4", "ios D00010002"), ("s4", "D00020002"), ("s4", "D00030003"),
        ("s4", "Kabc"), ("s4", "ZPQ"),
    ])
    assert got == want
    assert out.where(F.col("weight") != 1).count() == 0


def test_ids_on_made_up_rows(spark):
    from adlens.functions.identity import ID_COLUMN_NAMES, all_ids, is_identified, primary_id
    base = {c: "" for c in ID_COLUMN_NAMES}
    rows = [
        {**base, "idfa": "f", "androidid": "a"},
        {**base, "imei": " "},
        {**base, "imei": "　", "macsha1": "x "},
        {**base, "imei": None},
    ]
    schema = ", ".join(f"{c} string" for c in ID_COLUMN_NAMES)
    df = spark.createDataFrame([tuple(r[c] for c in ID_COLUMN_NAMES) for r in rows], schema)
    out = df.where(is_identified()).select(primary_id().alias("k"), all_ids().alias("ids")).collect()
    assert [(r.k, r.ids) for r in out] == [
        ("AD: a", ["AD: a", "ID: f"]), (None, []), ("MCS: x ", ["MCS: x "])]


def test_upsert_creates_a_missing_store_and_repeats_cleanly(spark, sf0001):
    from adlens.session import fresh_path
    missing = fresh_path(spark, "test-no-store")
    first_out = fresh_path(spark, "test-store-v1")
    first = profiles.profile_store_upsert(spark, sf0001, store=missing, out=first_out)
    batch = profiles.profile_serialize(spark, sf0001)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, batch.collect()))
    again = profiles.profile_store_upsert(spark, sf0001, store=first_out,
                                          out=fresh_path(spark, "test-store-v2"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_kept_profiles_are_returned_and_in_the_store(spark, sf0001):
    out = fresh_path(spark, "test-kept-profiles")
    rows = profiles.kept_user_profiles(spark, sf0001, out=out)
    assert sorted(map(str, rows.collect())) == sorted(map(str, profiles.user_profiles(spark, sf0001).collect()))
    day = profiles.stored_profiles(spark, out).where(f"day = '{profiles.DEFAULT_DAY}'")
    assert set(map(tuple, profiles.profile_serialize(spark, sf0001).collect())) <= set(map(tuple, day.collect()))


def test_a_new_store_version_writes_one_day_only(spark):
    # Made-up profiles of three days, one of them blank.
    def table(*rows):
        return spark.createDataFrame(rows, "user_key string, day string, tags string")

    first, second, third = (fresh_path(spark, "test-days") for _ in range(3))
    table(("u", "1", "a,1"), ("v", "1", "b,1"), ("u", "2", "c,1"), ("u", "", "d,1")).write.parquet(first)
    profiles.store_day(spark, table(("u", "1", "new,1")), "1", first, second)
    assert spark.read.parquet(f"{second}/days/*").count() == 2
    found = profiles.store_day(spark, table(("w", "3", "e,1")), "3", second, third).collect()
    assert spark.read.parquet(f"{third}/days/*").count() == 1
    assert sorted(map(tuple, found)) == [("u", "", "d,1"), ("u", "1", "new,1"), ("u", "2", "c,1"), ("v", "1", "b,1"), ("w", "3", "e,1")]


def test_rows_of_a_user_are_dealt_out_once_and_those_of_busy_users_summed(spark):
    # Made-up events: one id holds half of them, and 300 users have one or two each.
    events = spark.range(900).selectExpr("IF(id % 2 = 0, 'IM: 0', 'IM: ' || (1 + id % 300)) AS user_key",
                                         "'T' || id % 3 AS tag", "1L AS weight")
    assert busy_keys(events) == ["IM: 0"] and busy_keys(events.where("user_key != 'IM: 0'")) == []
    assert busy_keys(events.where("false")) == []
    dealt = deal_by_key(events, lambda part: part)
    assert dealt.where("user_key = 'IM: 0'").count() == 3
    homes = dealt.select("user_key", F.spark_partition_id().alias("home")).distinct()
    assert homes.count() == events.select("user_key").distinct().count()
    assert sorted(map(tuple, sum_tag_weights(dealt).collect())) == sorted(map(tuple, sum_tag_weights(events).collect()))


@pytest.mark.parametrize("busy", [[], ["IM: 0"]])
def test_tags_by_user_are_shuffled_once_for_ordinary_users(spark, sf0001, monkeypatch, busy):
    monkeypatch.setattr("adlens.operators.profiles.busy_keys", lambda events, key: busy)
    rows = profiles.user_tag_rows(spark, sf0001, by_user=True)
    found = profiles.serialized_profiles(rows, profiles.DEFAULT_DAY)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(user_key#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(user_key#\d+, tag", plan)) == len(busy)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, profiles.user_tag_rows(spark, sf0001).collect()))


def test_a_batch_is_computed_once_and_replaces_only_its_users(spark):
    # Made-up profiles: one stored user without a key, one stored twice, one replaced.
    schema = "user_key string, day string, tags string"
    first, second = (fresh_path(spark, "test-batch") for _ in range(2))
    others = [(None, "1", "n,1"), ("v", "1", "b,1"), ("v", "1", "b,1"), ("u0", "2", "c,1")]
    spark.createDataFrame([*others, ("u0", "1", "a,1")], schema).write.parquet(first)
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def user(number):
        computed.add(1)
        return f"u{number}"

    batch = spark.range(3).select(user("id").alias("user_key"), F.lit("1").alias("day"), F.lit("new,1").alias("tags"))
    found = profiles.store_day(spark, batch, "1", first, second)
    assert computed.value == 3
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(
        [*others, *((f"u{n}", "1", "new,1") for n in range(3))], schema).select(found.columns).collect()))
