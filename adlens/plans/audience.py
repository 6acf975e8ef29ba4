"""Audience reports: retention, cross-device reach and lookalike users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.identity import primary_id
from adlens.operators.graph import injective_draw
from adlens.operators.joins import join_hubs
from adlens.operators.overlap import MIN_SHARE, shared_users
from adlens.plans import duck as _duck
from adlens.plans.common import events
from adlens.plans.graph import ID_GRAPH_SQL, connected_components
from adlens.plans.profiles import SUMMED_USER_TAGS_SQL, keyed_events, user_tag_rows
from adlens.session import ensure_checkpoint_dir
from adlens.sources.tables import read_table


def retention(profiles: DataFrame) -> DataFrame:
    """Per first day and days since: how many users came back, of how many.

    ``profiles`` has one or more rows per ``user_key`` and ``day`` ('yyyyMMdd').
    Rows without a key or a valid day are left out. A user's days are gathered
    as a set, which the calendar bounds.
    """
    day = F.when(F.col("day").rlike(r"^[0-9]{8}\z"), F.try_to_timestamp("day", F.lit("yyyyMMdd")).cast("date"))
    seen = profiles.select("user_key", day.alias("seen")).where("user_key is not null and seen is not null")
    per_user = seen.groupBy("user_key").agg(F.min("seen").alias("cohort_day"), F.collect_set("seen").alias("days"))
    counts = (per_user.select("cohort_day", F.explode("days").alias("seen"))
              .groupBy("cohort_day", F.date_diff("seen", "cohort_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("users")))
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("users") / F.col("cohort_size")))


def audience_retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention of the users in the profile store."""
    return retention(read_table(spark, base, "profile_store"))


def cross_device_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per advertiser: impressions, the devices and people they reached, and how often.

    A person is a connected component of device ids over the whole log.
    Impressions are counted per advertiser and device first, so a device with
    many of them is one row when it meets its component.
    """
    shown = events(spark, base).where("requestmode = 2 and iseffective = 1")
    per_device = (shown.select("advertisersid", primary_id().alias("id"))
                  .groupBy("advertisersid", "id").agg(F.count(F.lit(1)).alias("n")))
    per_person = (join_hubs(per_device, connected_components(spark, base), "id", "left")
                  .groupBy("advertisersid", "component")
                  .agg(F.sum("n").alias("n"), F.count("id").alias("devices")))
    known = F.when(F.col("component").isNotNull(), F.col("n"))
    return (per_person.groupBy("advertisersid")
            .agg(F.sum("n").alias("impressions"),
                 F.sum(F.when(F.col("component").isNull(), F.col("n")).otherwise(0)).alias("unidentified"),
                 F.sum("devices").alias("devices"),
                 F.count("component").alias("people"),
                 F.avg(known).alias("avg_frequency"),
                 F.max(known).alias("max_frequency")))


def clicking_users(spark: SparkSession, base: str) -> DataFrame:
    """``user_key`` of everyone with at least one click."""
    return (keyed_events(spark, base).where("requestmode = 3 and iseffective = 1")
            .select("user_key").distinct())


def user_number(key: str, draw: int) -> Column:
    """A 64-bit number for a user key, null included; another one in each ``draw``."""
    return F.xxhash64(F.lit(draw), F.col(key))


def lookalike_scores(tags: DataFrame, seed: DataFrame) -> DataFrame:
    """Cosine similarity of each user outside ``seed`` to the seed's summed tag vector.

    ``tags`` holds one (user_key, tag, weight) row per user and tag. A tag counts
    its weight times ln(users / users with the tag), so tags that everyone has
    count nothing. Only the number of users and the seed vector's length, two
    numbers, pass through the driver. Every tag of every user meets its tag's value,
    and for that, users go by 64-bit numbers, which differ for all of them.
    """
    ensure_checkpoint_dir(tags.sparkSession)
    # Hashing the seed's keys spares sorting the tag rows, of which there are many more.
    seed_keys = seed.select("user_key").distinct().withColumn("in_seed", F.lit(True)).hint("shuffle_hash")
    marked = (tags.join(seed_keys, "user_key", "left")
              .withColumn("in_seed", F.col("in_seed").isNotNull()).checkpoint())
    users = marked.select(F.col("user_key").alias("id"), "in_seed").distinct().checkpoint()
    draw = injective_draw(users, user_number)
    seeded = F.sum(F.when(F.col("in_seed"), F.col("weight")).otherwise(0))
    per_tag = (marked.groupBy("tag").agg(F.log(F.lit(float(users.count())) / F.count(F.lit(1))).alias("rarity"),
                                         seeded.alias("seeded"))
               .select("tag", "rarity", (F.col("seeded") * F.col("rarity")).alias("seed_value"))
               .checkpoint())
    seed_length = per_tag.agg(F.sqrt(F.sum(F.col("seed_value") ** 2))).first()[0] or 0.0
    value = F.col("weight") * F.col("rarity")
    others = marked.where(~F.col("in_seed")).select(user_number("user_key", draw).alias("user"), "tag", "weight")
    per_user = (join_hubs(others, per_tag, "tag")
                .groupBy("user").agg(F.sum(value * F.col("seed_value")).alias("dot"),
                                     F.sqrt(F.sum(value * value)).alias("length")))
    lengths = F.col("length") * F.lit(float(seed_length))
    names = users.where(~F.col("in_seed")).select(F.col("id").alias("user_key"), user_number("id", draw).alias("user"))
    return (names.join(per_user, "user")
            .select("user_key", F.when(lengths > 0, F.col("dot") / lengths).otherwise(0.0).alias("similarity")))


def lookalike_audience(spark: SparkSession, base: str, seed: DataFrame | None = None) -> DataFrame:
    """Users outside the seed audience, by default everyone who clicked, with their similarity to it."""
    tags = user_tag_rows(spark, base, by_user=True)
    return lookalike_scores(tags, seed if seed is not None else clicking_users(spark, base))


def audience_overlap(spark: SparkSession, base: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Estimated users that any two audiences with ``min_share`` of all profiles have in common."""
    return shared_users(user_tag_rows(spark, base), min_share)


# DuckDB statements of the same results (see adlens.plans.duck).

AUDIENCE_RETENTION_SQL = r"""
WITH seen AS (
  SELECT DISTINCT user_key, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM profile_store
  WHERE regexp_full_match(day, '[0-9]{8}') AND user_key IS NOT NULL
), cohorts AS (
  SELECT user_key, min(d) AS cohort_day FROM seen WHERE d IS NOT NULL GROUP BY 1
), sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_day, (d - cohort_day)::INT AS days_later, count(*)::BIGINT AS users,
  cohort_size::BIGINT AS cohort_size, count(*) / cohort_size AS retention
FROM seen JOIN cohorts USING (user_key) JOIN sizes USING (cohort_day)
WHERE d IS NOT NULL GROUP BY cohort_day, d, cohort_size
"""
CROSS_DEVICE_REACH_SQL = f"""WITH RECURSIVE {ID_GRAPH_SQL},
shown AS (
  SELECT coalesce(advertisersid, 0) AS advertisersid, {_duck.PRIMARY_ID} AS id
  FROM ad_events WHERE requestmode = 2 AND iseffective = 1
), people AS (SELECT s.*, l.component FROM shown s LEFT JOIN labels l USING (id)),
often AS (
  SELECT advertisersid, max(n) AS most FROM (
    SELECT advertisersid, component, count(*) AS n FROM people WHERE id IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1)
SELECT p.advertisersid, count(*)::BIGINT AS impressions, count(*) FILTER (id IS NULL)::BIGINT AS unidentified,
  count(DISTINCT id)::BIGINT AS devices, count(DISTINCT component)::BIGINT AS people,
  count(id) / nullif(count(DISTINCT component), 0) AS avg_frequency, max(o.most)::BIGINT AS max_frequency
FROM people p LEFT JOIN often o ON p.advertisersid = o.advertisersid GROUP BY 1
"""
LOOKALIKE_AUDIENCE_SQL = SUMMED_USER_TAGS_SQL + f""",
seed AS (
  SELECT DISTINCT {_duck.PRIMARY_ID} AS user_key FROM ad_events
  WHERE requestmode = 3 AND iseffective = 1 AND {_duck.PRIMARY_ID} IS NOT NULL
), rarity AS (
  SELECT tag, ln((SELECT count(DISTINCT user_key) FROM summed) / count(*)) AS r FROM summed GROUP BY tag
), vectors AS (
  SELECT user_key, tag, weight * r AS v, user_key IN (SELECT user_key FROM seed) AS in_seed
  FROM summed JOIN rarity USING (tag)
), goal AS (SELECT tag, sum(v) AS g FROM vectors WHERE in_seed GROUP BY tag),
sums AS (
  SELECT user_key, coalesce(sum(v * g), 0) AS dot,
    sqrt(sum(v * v)) * coalesce((SELECT sqrt(sum(g * g)) FROM goal), 0) AS lengths
  FROM vectors LEFT JOIN goal USING (tag) WHERE NOT in_seed GROUP BY user_key)
SELECT user_key, CASE WHEN lengths > 0 THEN dot / lengths ELSE 0 END AS similarity FROM sums
"""
# Exact counts; the job's estimates differ by at most 5% of the users in either audience.
SHARED_USERS_SQL = SUMMED_USER_TAGS_SQL + """,
large AS (
  SELECT tag, count(*) AS users FROM summed GROUP BY tag
  HAVING 100 * count(*) >= (SELECT count(DISTINCT user_key) FROM summed)
), shared AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n FROM summed a JOIN summed b USING (user_key)
  WHERE a.tag < b.tag GROUP BY ALL)
SELECT a.tag AS tag_a, b.tag AS tag_b, coalesce(n, 0) AS shared, a.users + b.users - coalesce(n, 0) AS either
FROM large a JOIN large b ON a.tag < b.tag LEFT JOIN shared s ON s.tag_a = a.tag AND s.tag_b = b.tag
"""
