"""Joins against side tables whose size is checked before broadcasting.

A side table is broadcast only when the files it comes from are small. Spark
knows their bytes without reading them. Beyond the bound the plain shuffle
join runs, and adaptive execution still switches to a broadcast or splits
skewed partitions from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side tables from up to this many bytes of input are shipped to every task.
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024


def planned_bytes(table: DataFrame) -> int:
    """Spark's estimate of a table's size; for a stored table, that of its files."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(side: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       bound: DataFrame | list[DataFrame] | None = None) -> DataFrame:
    """Mark ``side`` for broadcast when its input holds at most ``max_bytes``.

    ``bound`` is one or more stored tables that ``side`` is built from; without
    it, the side's own estimate counts.
    """
    tables = bound if isinstance(bound, list) else [bound or side]
    return F.broadcast(side) if sum(map(planned_bytes, tables)) <= max_bytes else side


def join_hubs(many: DataFrame, one: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key``, where ``one`` has a single row per key and ``many`` may have a hub.

    ``one`` often ends in an aggregation by the key, whose partitions Spark would
    reuse; it can't split a hub then. A second key, derived from the first,
    makes both sides shuffle for the join, so adaptive execution can.
    """
    part = "hub__part"
    return (many.withColumn(part, F.hash(key)).join(one.withColumn(part, F.hash(key)), [key, part], how)
            .drop(part))
