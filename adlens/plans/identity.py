"""Device-id jobs: the primary user key and all ids of each identified event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.identity import all_ids, is_identified, primary_id
from adlens.plans.common import events
from adlens.plans import duck as _duck


def identified_events(spark: SparkSession, base: str) -> DataFrame:
    """Events with at least one non-empty id column (nulls count as empty)."""
    return events(spark, base).where(is_identified())


def user_primary_id(spark: SparkSession, base: str) -> DataFrame:
    return identified_events(spark, base).select("sessionid", primary_id().alias("user_key"))


def user_all_ids(spark: SparkSession, base: str) -> DataFrame:
    return identified_events(spark, base).select("sessionid", all_ids().alias("ids"))


# DuckDB statements of the same results (see adlens.plans.duck).

PRIMARY_USER_KEYS_SQL = (f"SELECT sessionid, {_duck.PRIMARY_ID} AS user_key FROM ad_events "
                         f"WHERE {_duck.IDENTIFIED}")
ALL_USER_IDS_SQL = (f"SELECT sessionid, {_duck.ALL_IDS} AS ids FROM ad_events "
                    f"WHERE {_duck.IDENTIFIED}")
