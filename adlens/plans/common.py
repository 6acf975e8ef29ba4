"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.log import clean_log
from adlens.operators.dictionary import app_dictionary, stop_word_set
from adlens.sources.tables import log_scan, read_table


def events(spark: SparkSession, base: str) -> DataFrame:
    """The stored ad log with nulls replaced as ingest would write them."""
    return clean_log(log_scan(spark, base))


def dictionary_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw dictionary file; its size bounds every dictionary built from it."""
    return read_table(spark, base, "app_dict_lines")


def stop_word_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stop_words")


def area_sources(spark: SparkSession, base: str) -> list[DataFrame]:
    """The cache and the geocoder answers; together they bound the cell-area table."""
    return [read_table(spark, base, "geo_cache"), read_table(spark, base, "geocode_responses")]


def dictionary(spark: SparkSession, base: str, split: str = "whitespace") -> DataFrame:
    return app_dictionary(read_table(spark, base, "app_dict_lines"), split)


def stop_words(spark: SparkSession, base: str) -> DataFrame:
    return stop_word_set(read_table(spark, base, "stop_words"))
