"""Click chances: complete rows, repeats on one side, and calibration on held-out events."""

from __future__ import annotations

import os
from collections import defaultdict
from math import log

from pyspark.sql import functions as F

from adlens.plans import clicks
from tests.conftest import data_root


def test_chances_are_calibrated_on_held_out_events(spark):
    base = os.path.join(data_root(), "sf0.1")
    rows = clicks.click_prediction(spark, base).collect()
    shown = spark.read.parquet(f"{base}/ad_events.parquet").where("iseffective = 1 and requestmode in (2, 3)")
    assert len(rows) == shown.count()
    held = [r for r in rows if r["held_out"]]
    assert len(held) >= 1000 and 0.17 < len(held) / len(rows) < 0.23
    learned = [r["clicked"] for r in rows if not r["held_out"]]
    share = sum(learned) / len(learned)

    def loss(chance):
        return -sum(log(chance(r) if r["clicked"] else 1 - chance(r)) for r in held) / len(held)

    assert loss(lambda r: r["p_click"]) <= 1.03 * loss(lambda r: share)
    by_session = {r["sessionid"]: r["p_click"] for r in held}
    per_tag = defaultdict(list)
    for r in clicks.shown_ads(spark, base).where("held_out").select(
            "sessionid", "clicked", F.explode("tags").alias("tag")).collect():
        per_tag[r["tag"]].append((r["clicked"], by_session[r["sessionid"]]))
    frequent = {t: v for t, v in per_tag.items() if len(v) >= 500}
    assert frequent
    for tag, pairs in frequent.items():
        assert abs(sum(c - p for c, p in pairs)) / len(pairs) < 0.08, tag


def test_odd_events_get_a_chance(spark, odd):
    rows = clicks.click_prediction(spark, odd).collect()
    assert rows and all(0 <= r["p_click"] <= 1 for r in rows)
