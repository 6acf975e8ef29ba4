"""Streaming jobs: totals survive a stop and restart and replayed batches."""

from __future__ import annotations

import pytest


from adlens.operators.kpi import region_counts
from adlens.functions.log import clean_log
from adlens.session import fresh_path
from adlens.streaming import jobs
from adlens.streaming.changelog import KeyedChangeLog


def _counts(df):
    return sorted(map(tuple, df.select("provincename", "cityname", "cnt").collect()))


def test_restart_neither_loses_nor_double_counts(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_events.parquet")
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=3)
    folder = fresh_path(spark, "test-stream-in")
    state = fresh_path(spark, "test-stream-state")
    parts[0].write.mode("append").parquet(folder)

    def run():
        stream = jobs.log_stream(spark, folder, max_files_per_trigger=1)
        sink = KeyedChangeLog(state + "/table", jobs.REGION)
        jobs.run_until_caught_up(jobs.region_count_updates(stream), sink, state + "/checkpoint")
        return sink.current(spark, "provincename string, cityname string, cnt long")

    first = run()
    assert _counts(first) == _counts(region_counts(clean_log(parts[0])))
    parts[1].write.mode("append").parquet(folder)
    parts[2].write.mode("append").parquet(folder)
    second = run()
    assert _counts(second) == _counts(region_counts(clean_log(log)))
    third = run()
    assert _counts(third) == _counts(second)


def test_replayed_batch_is_written_once(spark):
    table = fresh_path(spark, "test-changelog")
    sink = KeyedChangeLog(table, ["k"])
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    b1 = spark.createDataFrame([("a", 5)], "k string, v long")
    sink.write_batch(b0, 0)
    sink.write_batch(b1, 1)
    sink.write_batch(b1, 1)
    got = sorted(map(tuple, sink.current(spark, "k string, v long").collect()))
    assert got == [("a", 5), ("b", 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_profiles_equal_batch_profiles(spark, folder, sf0001, odd):
    from adlens.plans.profiles import user_profiles
    base = sf0001 if folder == "sf0.001" else odd
    got = {r.user_key: dict(r.tags) for r in jobs.user_profiles_stream(spark, base).collect()}
    want = {r.user_key: dict(r.tags) for r in user_profiles(spark, base).collect()}
    assert got == want and len(got) > 50


def test_stream_kpis_equal_batch_kpis(spark, sf0001):
    from adlens.plans.reports import kpi_by_region
    want = kpi_by_region(spark, sf0001)
    got = jobs.kpi_by_region_stream(spark, sf0001).select(*want.columns)
    for a, b in zip(sorted(map(tuple, got.collect())), sorted(map(tuple, want.collect())), strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:])


def test_streams_read_a_log_of_many_files(spark, sf0001):
    base = fresh_path(spark, "test-many-files")
    spark.read.parquet(f"{sf0001}/ad_events.parquet").repartition(5).write.parquet(f"{base}/ad_events.parquet")
    want = region_counts(clean_log(spark.read.parquet(f"{sf0001}/ad_events.parquet")))
    assert _counts(jobs.region_counts_stream(spark, base)) == _counts(want)


def test_stream_upserts_changed_profiles_into_store(spark, sf0001):
    from adlens.plans.profiles import profile_serialize
    state = fresh_path(spark, "test-profile-stream")
    jobs.user_profiles_stream(spark, sf0001, state=state)
    store = jobs.ProfileStoreSink(state + "/table", "20260307").current_profiles(spark)
    got = sorted(map(tuple, store.select("user_key", "day", "tags").collect()))
    want = sorted(map(tuple, profile_serialize(spark, sf0001).select("user_key", "day", "tags").collect()))
    assert got == want
