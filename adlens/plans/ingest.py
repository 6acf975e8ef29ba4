"""Ingest jobs: raw log lines to typed Parquet, and the side-input loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.dictionary import upsert_dictionary
from adlens.plans import duck as _duck
from adlens.schema import DOUBLE_COLUMNS, INT_COLUMNS, LOG_COLUMNS
from adlens.plans.common import dictionary, stop_words
from adlens.session import fresh_path
from adlens.sinks.files import write_parquet
from adlens.sources.raw_log import rejected_lines, split_lines, typed_log
from adlens.sources.tables import read_table


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_log_lines")


def log_split_lines(spark: SparkSession, base: str) -> DataFrame:
    return split_lines(log_lines(spark, base))


def log_rejected_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lines ingest drops, written to a quarantine location and read back."""
    rejected = rejected_lines(log_lines(spark, base))
    target = out or fresh_path(spark, "log_quarantine")
    write_parquet(rejected, target)
    return spark.read.parquet(target)


def log_to_parquet(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raw log lines to the typed 85-column log, stored as Snappy Parquet."""
    typed = typed_log(split_lines(log_lines(spark, base)))
    target = out or fresh_path(spark, "ad_log")
    write_parquet(typed, target)
    return spark.read.parquet(target)


def app_dict_load(spark: SparkSession, base: str) -> DataFrame:
    """The dictionary as tagging reads it: split at every ASCII white-space character."""
    return dictionary(spark, base, "whitespace")


def app_dict_load_tab(spark: SparkSession, base: str) -> DataFrame:
    """The dictionary split at tabs only, the form that fills the stored dictionary."""
    return dictionary(spark, base, "tab")


def stopwords_load(spark: SparkSession, base: str) -> DataFrame:
    return stop_words(spark, base)


def app_dict_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the dictionary file to the stored dictionary; write and return the new version."""
    merged = upsert_dictionary(read_table(spark, base, "app_catalog"),
                               dictionary(spark, base, "tab"))
    target = out or fresh_path(spark, "app_catalog")
    write_parquet(merged, target)
    return spark.read.parquet(target)


# DuckDB statements of the same results (see adlens.plans.duck).

_LINES = r"""l AS (
  SELECT line_no, file_name, line, regexp_replace(line, '\r\z', '') AS s FROM ad_log_lines
), c AS (
  SELECT *, string_split(s, ',') AS pieces, """ + _duck.utf16_length("s") + """ AS n FROM l
)"""

SPLIT_LOG_LINES_SQL = f"""WITH {_LINES}
SELECT line_no, CASE WHEN len(pieces) > n
  THEN list_concat(pieces[1:n - 1], [array_to_string(pieces[n:], ',')]) ELSE pieces END AS fields
FROM c WHERE n >= 85 AND len(pieces) >= 85"""

REJECTED_LOG_LINES_SQL = f"""WITH {_LINES}
SELECT line_no, file_name, line, len(pieces)::INTEGER AS field_count
FROM c WHERE NOT (n >= 85 AND len(pieces) >= 85)"""

_WHITESPACE_DICT = r"""SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT line_no, string_split_regex(line, '[ \t\n\v\f\r]') AS f FROM app_dict_lines)
WHERE len(f) >= 5 GROUP BY 1"""
_TAB_DICT = r"""SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT line_no, string_split_regex(line, '\t') AS f FROM app_dict_lines)
WHERE len(f) >= 5 GROUP BY 1"""

APP_DICTIONARY_SQL = _WHITESPACE_DICT
APP_DICTIONARY_TAB_SQL = _TAB_DICT
STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"
APP_CATALOG_AFTER_UPSERT_SQL = f"""WITH n AS ({_TAB_DICT})
SELECT appid, appname FROM app_catalog WHERE appid NOT IN (SELECT appid FROM n)
UNION ALL SELECT appid, appname FROM n"""


def _duck_int(field: str) -> str:
    t = f"translate({field}, '０１２３４５６７８９', '0123456789')"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END, 0)"


def _duck_double(field: str) -> str:
    t = f"regexp_replace({field}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    grammar = "[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '{grammar}') "
            f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) END, 0.0)")


def _typed_column(i: int, name: str) -> str:
    field = f"fields[{i + 1}]"
    if name in INT_COLUMNS:
        return f"{_duck_int(field)} AS \"{name}\""
    if name in DOUBLE_COLUMNS:
        return f"{_duck_double(field)} AS \"{name}\""
    return f"coalesce({field}, '') AS \"{name}\""


TYPED_LOG_FROM_LINES_SQL = (
    f"SELECT {', '.join(_typed_column(i, c) for i, c in enumerate(LOG_COLUMNS))}\n"
    f"FROM ({SPLIT_LOG_LINES_SQL})")
