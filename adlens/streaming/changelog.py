"""A keyed table fed by streaming micro-batches, exactly once.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key it changed. Each batch is written as partition ``_epoch=<id>``
with dynamic partition overwrite, so a batch that is replayed after a
failure rewrites its own partition and nothing is counted twice. The
table's current content is, per key, the row of the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sinks.files import read_parquet_or_empty

EPOCH = "_epoch"


class KeyedChangeLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(self.path))

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """The latest row per key. ``schema`` gives every column's type, keys
        included; a log that no batch has written yet reads as empty."""
        df = read_parquet_or_empty(spark, self.path, f"{schema}, {EPOCH} long")
        latest = F.max_by(F.struct(*[c for c in df.columns if c not in self.keys and c != EPOCH]),
                          F.col(EPOCH))
        return (df.groupBy(*self.keys).agg(latest.alias("v"))
                .select(*self.keys, "v.*"))


