"""Raw ad-log text: comma-separated lines of 85 positional fields.

A line is kept when it has at least 85 characters and at least 85
comma-separated pieces; quotes mean nothing, empty pieces count, and a line
of L characters yields at most L pieces (the last one holding the rest).
Rejected lines are kept aside with their field counts instead of vanishing.
Typing follows the JVM parsers the log format was written for: a bad number
becomes 0 and text stays verbatim, so ingest never writes a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import jvm_double_sql, jvm_int_sql
from adlens.functions.text import utf16_length
from adlens.schema import DOUBLE_COLUMNS, INT_COLUMNS, LOG_COLUMNS, LOG_FIELD_COUNT


def read_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log files as ``(line_no, file_name, line)``.

    ``line_no`` orders lines within the scan (file, then position); it is
    captured at the scan, before any shuffle.
    """
    df = spark.read.text(paths)
    return df.select(F.monotonically_increasing_id().alias("line_no"),
                     F.col("_metadata.file_path").alias("file_name"),
                     F.col("value").alias("line"))


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _field_count(text: Column) -> Column:
    """Comma-separated pieces of ``text``: commas + 1 (an empty line has 1)."""
    return (F.length(text) - F.length(F.regexp_replace(text, ",", "")) + 1).cast("int")


def _kept(text: Column) -> Column:
    return (utf16_length(text) >= LOG_FIELD_COUNT) & (_field_count(text) >= LOG_FIELD_COUNT)


def split_lines(lines: DataFrame) -> DataFrame:
    """(line_no, fields) for every line ingest keeps."""
    text = _without_cr(F.col("line"))
    staged = lines.select("line_no", text.alias("text"))
    return (staged.where(_kept(F.col("text")))
            .select("line_no", F.split(F.col("text"), ",", utf16_length(F.col("text")))
                    .alias("fields")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(line_no, file_name, line, field_count) for every line ingest drops."""
    staged = lines.select("line_no", "file_name", "line", _without_cr(F.col("line")).alias("text"))
    return (staged.where(~_kept(F.col("text")))
            .select("line_no", "file_name", "line", _field_count(F.col("text")).alias("field_count")))


def typed_log(split: DataFrame) -> DataFrame:
    """The 85 typed log columns from split fields; extra fields are ignored."""
    exprs = []
    for i, name in enumerate(LOG_COLUMNS):
        raw = f"get(fields, {i})"
        if name in INT_COLUMNS:
            value = jvm_int_sql(raw)
        elif name in DOUBLE_COLUMNS:
            value = jvm_double_sql(raw)
        else:
            value = f"coalesce({raw}, '')"
        exprs.append(f"{value} AS `{name}`")
    return split.selectExpr(*exprs)
