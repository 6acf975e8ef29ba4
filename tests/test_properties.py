"""Invariants that hold whatever the data: funnel order, conserved weights,
results independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators.profiles import parse_tag_pairs
from adlens.plans import profiles, reports


def test_funnel_is_ordered(spark, sf001):
    bad = reports.kpi_by_region(spark, sf001).where(
        (F.col("raw_requests") < F.col("valid_requests"))
        | (F.col("valid_requests") < F.col("ad_requests"))
        | (F.col("wins") > F.col("bids")))
    assert bad.count() == 0


def test_report_totals_equal_event_totals(spark, sf001):
    by_region = reports.kpi_by_region(spark, sf001).agg(
        F.sum("raw_requests"), F.sum("wins"), F.round(F.sum("ad_spend"), 6)).collect()[0]
    per_event = reports.event_kpi_flags(spark, sf001).agg(
        F.sum("raw_requests"), F.sum("wins"), F.round(F.sum("ad_spend"), 6)).collect()[0]
    assert tuple(by_region) == tuple(per_event)


def test_merge_conserves_weight(spark, sf001):
    store = spark.read.parquet(f"{sf001}/profile_store.parquet")
    pairs = parse_tag_pairs(store, ["user_key"]).agg(F.sum("weight")).collect()[0][0]
    merged = profiles.tags_merge(spark, sf001).agg(F.sum("weight")).collect()[0][0]
    assert pairs == merged


def test_profiles_do_not_depend_on_partitioning(spark, sf0001):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return {r.user_key: dict(r.tags) for r in profiles.user_profiles(spark, sf0001).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run(3) == run(17)
