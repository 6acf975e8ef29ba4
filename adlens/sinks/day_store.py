"""A table kept by day, where a new version writes only the day that changed.

A version is a folder with a small list of places: one per day that was written
since the table began, and one for all other days (the table it began from). A
new version copies the list and names a new folder for its day, so no data of
other days is rewritten and no file is ever changed or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sinks.files import read_parquet_or_empty


def places(spark: SparkSession, path: str) -> dict[str | None, str]:
    """Where each day's rows are; under None, those of all days not listed."""
    listed = read_parquet_or_empty(spark, f"{path}/places", "day string, place string").collect()
    return {row.day: row.place for row in listed} or {None: path}


def read_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's current rows; ``path`` is a version, a plain Parquet table or nothing yet."""
    found = places(spark, path)
    others = found.pop(None, None)
    rows = read_parquet_or_empty(spark, others, schema)
    if found:
        kept = rows.where(~F.coalesce(F.col("day").isin(*found), F.lit(False)))
        rows = kept.unionByName(spark.read.schema(schema).parquet(*found.values()))
    return rows


def replace_day(spark: SparkSession, path: str, out: str, day: str, rows: DataFrame,
                kept: Callable[[DataFrame], DataFrame]) -> None:
    """Write version ``out`` of the table at ``path``, in which ``rows`` and those they let stay are all of ``day``.

    ``kept`` gives the rows that stay. It gets ``rows`` as written, so they aren't computed again for it.
    """
    place = f"{out}/days/{uuid.uuid4().hex}"
    rows.write.parquet(place)
    kept(spark.read.schema(rows.schema).parquet(place)).write.mode("append").parquet(place)
    listed = places(spark, path) | {day: place}
    spark.createDataFrame([*listed.items()], "day string, place string").coalesce(1).write.parquet(f"{out}/places")
