"""File sinks.

Every writer fails if the target exists (``errorifexists``) unless told
otherwise: jobs write each table version to a new location and never over
files they are reading. ``single_file`` gathers the output into one file
with ``repartition(1)``; the aggregation before it still runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _writer(df: DataFrame, single_file: bool, mode: str):
    return (df.repartition(1) if single_file else df).write.mode(mode)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  single_file: bool = False, mode: str = "errorifexists") -> None:
    w = _writer(df, single_file, mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None,
               single_file: bool = False, mode: str = "errorifexists") -> None:
    w = _writer(df, single_file, mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def write_lines(lines: DataFrame, path: str, single_file: bool = False,
                mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as plain text lines."""
    _writer(lines, single_file, mode).text(path)


def csv_line(key_cols: list[str], value_cols: list[str]) -> F.Column:
    """'key,...,v1,...,vn' with values printed as doubles, nothing quoted.

    Line ends in keys are written as blanks, so every row keeps to one line.
    """
    parts = [F.translate(F.col(c).cast("string"), "\r\n", "  ") for c in key_cols]
    parts += [F.col(c).cast("double").cast("string") for c in value_cols]
    return F.concat_ws(",", *parts).alias("value")


def tuple_line(cols: list[str]) -> F.Column:
    """'(a,b,c)', the printed form of a tuple."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]),
                    F.lit(")")).alias("value")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stored table with ``schema``, or an empty one when it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
