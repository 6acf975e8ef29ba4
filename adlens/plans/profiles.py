"""Per-user profile jobs and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.identity import is_identified, primary_id
from adlens.operators import tags as T
from adlens.operators.profiles import (deal_by_key, parse_tag_pairs, profile_maps, serialize_entries,
                                       serialize_maps, sum_tag_weights, upsert_day)
from adlens.plans import duck as _duck
from adlens.plans.common import dictionary, dictionary_lines, events, stop_word_lines, stop_words
from adlens.session import fresh_path
from adlens.sinks.day_store import read_days, replace_day
from adlens.sources.tables import read_table, table_path

DEFAULT_DAY = "20260307"

PROFILE_STORE_SCHEMA = "user_key string, tags string, day string"

# Size of the distinct-count sketches: 2^14 HLL buckets, about 0.8% relative
# standard error. A sketch starts as a short list and grows with the
# cardinality it has seen, so rare tags stay small.
SKETCH_LG_K = 14


def distinct_estimate(col: str) -> F.Column:
    """Estimated distinct non-null values of ``col`` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def keyed_events(spark: SparkSession, base: str) -> DataFrame:
    """Identified events with a non-null primary ``user_key``."""
    return (events(spark, base).where(is_identified())
            .withColumn("user_key", primary_id())
            .where(F.col("user_key").isNotNull()))


def profile_rules(channel: bool = True) -> list:
    """The tag rules of a user profile: ad slot, app, channel (optional), keywords,
    the three device rules and region."""
    rules = [T.ad_slot_rule(), T.app_rule()]
    if channel:
        rules.append(T.channel_rule())
    rules += [T.keyword_rule(), T.device_os_rule(), T.device_network_rule(),
              T.device_carrier_rule(), T.region_rule()]
    return rules


def user_tag_rows(spark: SparkSession, base: str, stored_dict: bool = False, by_user: bool = False) -> DataFrame:
    """``(user_key, tag, weight)`` summed per user and tag.

    With ``by_user``, all rows of a user are in one partition, so later steps per
    user need no shuffle. Rows then come in another order, and so would the entries
    of maps gathered from them.
    """
    if stored_dict:
        names = bound = read_table(spark, base, "app_catalog")
    else:
        names, bound = dictionary(spark, base, "whitespace"), dictionary_lines(spark, base)

    def tag(log: DataFrame) -> DataFrame:
        return T.tag_rows(T.with_app_names(log, names, bound), ["user_key"], profile_rules(channel=not stored_dict),
                          stop_words(spark, base), stop_word_lines(spark, base))

    log = keyed_events(spark, base)
    return sum_tag_weights(deal_by_key(log, tag) if by_user else tag(log))


def user_profiles(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Tag profiles keyed by primary device id, with channel tags."""
    return profile_maps(user_tag_rows(spark, base), day)


def user_profiles_stored_dict(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Tag profiles from the stored app dictionary, without channel tags."""
    return profile_maps(user_tag_rows(spark, base, stored_dict=True), day)


def serialized_profiles(summed: DataFrame, day: str) -> DataFrame:
    """(user_key, day, 'tag,weight,...') from summed tag rows, ordered by tag."""
    return (summed.groupBy("user_key")
            .agg(serialize_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
            .select("user_key", F.lit(day).alias("day"), "tags"))


def profile_serialize(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    return serialized_profiles(user_tag_rows(spark, base), day)


def tags_merge(spark: SparkSession, base: str) -> DataFrame:
    """Stored profiles merged across days: one total per user and tag."""
    pairs = parse_tag_pairs(read_table(spark, base, "profile_store"), ["user_key"])
    return sum_tag_weights(pairs)


def tag_audience_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: how many profiles carry it and its total weight."""
    return (user_tag_rows(spark, base).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("weight").cast("long").alias("total_weight")))


def approx_audience_by_tag(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per tag from mergeable sketches.

    Each task sketches its own rows and only sketches cross the shuffle, so
    a tag carried by most users costs no more than a rare one, and a rare tag
    costs only a few bytes.
    """
    log = T.with_app_names(keyed_events(spark, base), dictionary(spark, base, "whitespace"),
                           dictionary_lines(spark, base))
    rows = T.tag_rows(log, ["user_key"], profile_rules(channel=True), stop_words(spark, base),
                      stop_word_lines(spark, base))
    return rows.groupBy("tag").agg(distinct_estimate("user_key").alias("users_estimate"))


def approx_distinct_devices_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per province and city; unidentified rows add 0."""
    log = events(spark, base)
    key = F.when(is_identified(), primary_id())
    return (log.select("provincename", "cityname", key.alias("user_key"))
            .groupBy("provincename", "cityname")
            .agg(F.coalesce(distinct_estimate("user_key"), F.lit(0.0)).alias("users_estimate")))


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profile store at ``path``; a store that does not exist yet is empty."""
    return read_days(spark, path, PROFILE_STORE_SCHEMA).select("user_key", "day", "tags")


def store_day(spark: SparkSession, batch: DataFrame, day: str, store: str, out: str | None = None) -> DataFrame:
    """Write serialized profiles of one day into a new version of ``store``, and return it.

    Rows of the same users and day are replaced. Only that day's rows are written.
    """
    target = out or fresh_path(spark, "profile_store")
    replace_day(spark, store, target, day, batch.select("user_key", "day", "tags"),
                lambda written: upsert_day(stored_profiles(spark, store), written, day))
    return stored_profiles(spark, target)


def profile_store_upsert(spark: SparkSession, base: str, day: str = DEFAULT_DAY,
                         out: str | None = None, store: str | None = None) -> DataFrame:
    """Write one day's profiles into the profile store and return the new store.

    ``store`` defaults to the ``profile_store`` table under ``base``; a missing
    store starts empty. The new version goes to a new location.
    """
    batch = serialized_profiles(user_tag_rows(spark, base, by_user=True), day)
    return store_day(spark, batch, day, store or table_path(base, "profile_store"), out)


def keep_profiles(spark: SparkSession, base: str, found: DataFrame, day: str, out: str | None = None) -> DataFrame:
    """Store one day's profile maps, also in the profile store, and return them as stored."""
    path = fresh_path(spark, "profiles")
    found.write.parquet(path)
    kept = spark.read.parquet(path)
    store_day(spark, serialize_maps(kept), day, table_path(base, "profile_store"), out)
    return kept


def kept_user_profiles(spark: SparkSession, base: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """``user_profiles``, written into a new version of the profile store (``out``) as well."""
    return keep_profiles(spark, base, user_profiles(spark, base, day), day, out)


# DuckDB statements of the same results (see adlens.plans.duck).

_PROFILE_TAGGERS = ["ad_slot", "app", "channel", "keywords", "os", "network", "carrier", "region"]
_STORED_DICT_TAGGERS = ["ad_slot", "app", "keywords", "os", "network", "carrier", "region"]
_KEYED = {"key": _duck.PRIMARY_ID, "where": f"WHERE ({_duck.IDENTIFIED}) AND {_duck.PRIMARY_ID} IS NOT NULL"}

_USER_TAGS = _duck.tags_sql(_PROFILE_TAGGERS, key=_KEYED["key"], where=_KEYED["where"])
_USER_TAGS_STORED_DICT = _duck.tags_sql(
    _STORED_DICT_TAGGERS, key=_KEYED["key"], where=_KEYED["where"], names_table="catalog",
    extra_ctes="catalog AS (SELECT appid, appname AS dict_name FROM app_catalog)")

_SUMMED = "summed AS (SELECT k AS user_key, tag, count(*)::BIGINT AS weight FROM tagged GROUP BY 1, 2)\n"

SUMMED_USER_TAGS_SQL = _USER_TAGS.rstrip() + ",\n" + _SUMMED
USER_PROFILES_SQL = (SUMMED_USER_TAGS_SQL
                     + f"SELECT user_key, '{DEFAULT_DAY}' AS day, "
                       "map_from_entries(list({'k': tag, 'v': weight})) AS tags "
                       "FROM summed GROUP BY user_key")
USER_PROFILES_STORED_DICT_SQL = (_USER_TAGS_STORED_DICT.rstrip() + ",\n" + _SUMMED
                                 + f"SELECT user_key, '{DEFAULT_DAY}' AS day, "
                                   "map_from_entries(list({'k': tag, 'v': weight})) AS tags "
                                   "FROM summed GROUP BY user_key")
SERIALIZED_PROFILES_SQL = (_USER_TAGS.rstrip() + ",\n" + _SUMMED
                           + f"SELECT user_key, '{DEFAULT_DAY}' AS day, "
                             "string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags "
                             "FROM summed GROUP BY user_key")
TAG_AUDIENCE_SIZES_SQL = (_USER_TAGS.rstrip() + ",\n" + _SUMMED
                          + "SELECT tag, count(*)::BIGINT AS users, sum(weight)::BIGINT AS total_weight "
                            "FROM summed GROUP BY tag")
EXACT_AUDIENCE_BY_TAG_SQL = (_USER_TAGS
                             + "SELECT tag, count(DISTINCT k)::DOUBLE AS users_estimate "
                               "FROM tagged GROUP BY tag")
EXACT_DISTINCT_USERS_BY_REGION_SQL = f"""
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  count(DISTINCT CASE WHEN {_duck.IDENTIFIED} THEN {_duck.PRIMARY_ID} END)::DOUBLE AS users_estimate
FROM ad_events GROUP BY 1, 2
"""
MERGED_STORED_TAGS_SQL = """
WITH p AS (
  SELECT user_key, string_split(tags, ',') AS pieces FROM profile_store
), pairs AS (
  SELECT user_key, pieces[2 * i + 1] AS tag, pieces[2 * i + 2] AS w
  FROM (SELECT user_key, pieces, unnest(range(0, len(pieces) // 2)) AS i FROM p)
)
SELECT user_key, tag, sum(CAST(w AS BIGINT))::BIGINT AS weight
FROM pairs WHERE regexp_full_match(w, '[+-]?[0-9]+') GROUP BY 1, 2
"""
PROFILE_STORE_AFTER_UPSERT_SQL = (
    _USER_TAGS.rstrip() + ",\n" + _SUMMED
    + f""", batch AS (
  SELECT user_key, '{DEFAULT_DAY}' AS day,
    string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
  FROM summed GROUP BY user_key)
SELECT user_key, day, tags FROM profile_store s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.user_key = s.user_key AND b.day = s.day)
UNION ALL SELECT user_key, day, tags FROM batch
""")
