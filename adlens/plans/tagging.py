"""Per-event tag jobs: one ``(sessionid, tag, weight)`` row per earned tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import tags as T
from adlens.plans.common import dictionary, dictionary_lines, events, stop_word_lines, stop_words
from adlens.sources.tables import read_table
from adlens.plans import duck as _duck

KEYS = ["sessionid"]


def tag_ad_slot(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_rows(events(spark, base), KEYS, [T.ad_slot_rule()])


def tag_app(spark: SparkSession, base: str) -> DataFrame:
    log = T.with_app_names(events(spark, base), dictionary(spark, base, "whitespace"),
                           dictionary_lines(spark, base))
    return T.tag_rows(log, KEYS, [T.app_rule()])


def tag_app_stored(spark: SparkSession, base: str) -> DataFrame:
    catalog = read_table(spark, base, "app_catalog")
    log = T.with_app_names(events(spark, base), catalog, catalog)
    return T.tag_rows(log, KEYS, [T.app_rule()])


def tag_channel(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_rows(events(spark, base), KEYS, [T.channel_rule()])


def tag_device_os(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_rows(events(spark, base), KEYS, [T.device_os_rule()])


def tag_device_network(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_rows(events(spark, base), KEYS, [T.device_network_rule()])


def tag_device_carrier(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_rows(events(spark, base), KEYS, [T.device_carrier_rule()])


def tag_keywords(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_rows(events(spark, base), KEYS, [T.keyword_rule()], stop_words(spark, base),
                      stop_word_lines(spark, base))


def tag_region(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_rows(events(spark, base), KEYS, [T.region_rule()])


def tag_custom(spark: SparkSession, base: str, rules: list | None = None) -> DataFrame:
    """Apply a caller-supplied list of tag rules and concatenate their tags.

    ``rules`` are array-valued tag rules (see ``adlens.operators.tags``); by
    default the rules that need no lookup table: ad slot, channel, the three
    device rules and region.
    """
    if rules is None:
        rules = [T.ad_slot_rule(), T.channel_rule(), T.device_os_rule(),
                 T.device_network_rule(), T.device_carrier_rule(), T.region_rule()]
    return T.tag_rows(events(spark, base), KEYS, rules)


# DuckDB statements of the same results (see adlens.plans.duck).


def _per_event(tagger: str, names_table: str = "tag_dict", extra: str = "") -> str:
    return (_duck.tags_sql([tagger], names_table=names_table, extra_ctes=extra)
            + "SELECT k AS sessionid, tag, 1::BIGINT AS weight FROM tagged")


AD_SLOT_TAGS_SQL = _per_event("ad_slot")
APP_TAGS_SQL = _per_event("app")
APP_TAGS_FROM_CATALOG_SQL = _per_event(
    "app", "catalog", "catalog AS (SELECT appid, appname AS dict_name FROM app_catalog)")
CHANNEL_TAGS_SQL = _per_event("channel")
DEVICE_OS_TAGS_SQL = _per_event("os")
DEVICE_NETWORK_TAGS_SQL = _per_event("network")
DEVICE_CARRIER_TAGS_SQL = _per_event("carrier")
KEYWORD_TAGS_SQL = _per_event("keywords")
REGION_TAGS_SQL = _per_event("region")
DEFAULT_CUSTOM_TAGS_SQL = (
    _duck.tags_sql(["ad_slot", "channel", "os", "network", "carrier", "region"])
    + "SELECT k AS sessionid, tag, 1::BIGINT AS weight FROM tagged")
