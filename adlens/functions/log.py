"""Null handling for the stored log.

Ingest never writes nulls: missing text is '' and a bad number is 0. Tables
that come from elsewhere may hold nulls, so jobs read the log through
``clean_log``, which restores that convention. Spark prunes the columns a job
does not use, so the full projection costs nothing at run time; it is built
as one list of SQL expressions, which keeps plan construction fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_DEFAULTS = {
    T.StringType: "''",
    T.IntegerType: "0",
    T.LongType: "0L",
    T.DoubleType: "0.0D",
}


def clean_log(df: DataFrame) -> DataFrame:
    """Replace null text with '' and null numbers with 0 in every column."""
    exprs = []
    for field in df.schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        default = _DEFAULTS.get(type(field.dataType))
        exprs.append(f"coalesce({name}, {default}) AS {name}" if default else name)
    return df.selectExpr(*exprs)
