"""How many users any two large audiences share, from sketches that intersect."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import join_hubs
from adlens.session import ensure_checkpoint_dir

MIN_SHARE = 0.01
# Theta sketches of 2^14 hashes. Their standard error is below 0.8% of the users in
# either audience, so 5% is over six standard errors away for each pair.
SKETCH_LG_K = 14
# Tags are dealt into this many groups; each pair of groups is compared on its own.
GROUPS = 16


def shared_users(members: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(tag_a, tag_b, shared_estimate) of each pair of large audiences.

    ``members`` has one row per ``user_key`` and ``tag``. An audience is large if it
    holds at least ``min_share`` of all users, so their number depends on how many
    tags a user has, not on how many users there are. A sketch has a fixed size
    however large its audience is, and tasks sketch their own rows first.
    """
    ensure_checkpoint_dir(members.sparkSession)
    members = members.select("user_key", "tag").checkpoint()
    total = members.select("user_key").distinct().count()
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    large = members.groupBy("tag").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least)
    sketches = (join_hubs(members, large, "tag").groupBy("tag", "users")
                .agg(F.theta_sketch_agg("user_key", SKETCH_LG_K).alias("sketch"))
                .withColumn("own", F.pmod(F.xxhash64("tag"), F.lit(GROUPS))).checkpoint())
    dealt = sketches.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
    a, b = dealt.alias("a"), dealt.alias("b")
    # Tags of one group meet wherever that group goes; they count only where it meets itself.
    pairs = a.join(b, (F.col("a.low") == F.col("b.low")) & (F.col("a.high") == F.col("b.high"))
                   & (F.col("a.tag") < F.col("b.tag"))
                   & (F.least("a.own", "b.own") == F.col("a.low")) & (F.greatest("a.own", "b.own") == F.col("a.high")))
    estimate = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    # The exact sizes bound what two audiences can share.
    fewest = F.greatest(F.lit(0), F.col("a.users") + F.col("b.users") - F.lit(total))
    return pairs.select(F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"),
                        F.greatest(fewest, F.least(estimate, "a.users", "b.users")).cast("double").alias("shared_estimate"))
