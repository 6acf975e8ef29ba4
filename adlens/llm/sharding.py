"""Balanced shards through fixed virtual slots and a versioned slot map.

Every record hashes to one of a fixed number of slots, for ever. Only the
bytes of each slot are aggregated, and a small map says which shard holds a
slot. Rebalancing edits that map: slots stay where they are unless their shard
is over its share, and only the slots taken off move. The map is a table of
(version, slot, shard), so earlier layouts remain readable.

All steps are DataFrame and SQL expressions. The map has one row per slot, so
its size never depends on the data.

Defined cases: a null text has size zero plus the fixed cost of a record.
Records without an id are spread over the slots by their text. Repeated records
are placed each for itself. Without records the map deals out the slots evenly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.session import fresh_path

SLOTS = 8192


def virtual_slot(key: Column | str = "doc_id", slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(slot, bytes, rows) for every slot, used or not; records have slot and size."""
    used = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(used, "slot", "left").fillna(0, ["bytes", "rows"])


def edit_map(sizes: DataFrame, shards: int, current: DataFrame | None = None,
             slack: float = 0.001) -> DataFrame:
    """The next version of a slot map: (version, slot, shard).

    ``current`` is one version of a map, or nothing for the first. A slot stays
    on its shard while the shard keeps within its even share plus ``slack``.
    The others, and those of shards that no longer exist, go one by one,
    largest first, to the shard with the fewest bytes.
    """
    if current is None:
        held = sizes.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        held = sizes.join(current.select("slot", "shard", "version"), "slot", "left")
    whole = Window.partitionBy(F.lit(0))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    held = held.withColumns({"share": F.sum("bytes").over(whole) / shards * (1 + slack), "filled": filled,
                             "last": F.coalesce(F.max("version").over(whole), F.lit(0))})
    stays = F.col("shard").isNotNull() & (F.col("shard") < shards) & (F.col("filled") <= F.col("share"))
    held = held.select("slot", "bytes", "last", F.when(stays, F.col("shard")).alias("kept"))

    # One small row: what each shard keeps, and the slots to place, largest first.
    state = held.agg(
        F.max("last").alias("last"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("kept") == s, F.col("bytes"))), F.lit(0)).cast("long")
                  for s in range(shards)]).alias("loads"),
        F.sort_array(F.collect_list(F.when(F.col("kept").isNull(), F.struct("bytes", "slot"))), False)
        .alias("moving"))
    start = F.struct(F.col("loads").alias("loads"), F.array().cast("array<int>").alias("placed"))

    def place(done: Column, slot: Column) -> Column:
        least = F.array_position(done["loads"], F.array_min(done["loads"])).cast("int")
        return F.struct(
            F.transform(done["loads"], lambda load, i: load + F.when(i + 1 == least, slot["bytes"])
                        .otherwise(F.lit(0))).alias("loads"),
            F.concat(done["placed"], F.array(least - 1)).alias("placed"))

    placed = F.aggregate("moving", start, place, lambda done: done["placed"])
    moved = (state.select("last", F.explode(F.arrays_zip(F.col("moving.slot").alias("slot"), placed.alias("to")))
                          .alias("move")).select(F.col("move.slot").alias("slot"), F.col("move.to").alias("shard"), "last"))
    kept = held.where("kept is not null").select("slot", F.col("kept").alias("shard"), "last")
    return kept.unionByName(moved).select((F.col("last") + 1).alias("version"), "slot", "shard")


def store_map(slot_map: DataFrame, path: str) -> DataFrame:
    """Append a version to the stored map and return that version."""
    spark = slot_map.sparkSession
    slot_map.write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    return stored.where(F.col("version") == stored.agg(F.max("version")).first()[0])


def last_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of the map stored at ``path``, or None before the first."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.where(F.col("version") == stored.agg(F.max("version")).first()[0])


def place_records(docs: DataFrame, shards: int, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, slot) of every record.

    With ``map_path``, the last map stored there is edited and the new version is
    added to it, so most records stay on the shard of the run before. Keep
    ``slots`` the same for all runs. Without it, the layout starts afresh.

    ``slot`` is the record's place in its shard, without gaps from 0. It is the
    place within the record's virtual slot after all earlier slots of the
    shard, so no shard is ever sorted as a whole.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.struct("doc_id", F.when(F.col("doc_id").isNull(), text))
    path = fresh_path(spark, "record-sizes")
    docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                virtual_slot(key, slots).alias("slot")).write.parquet(path)
    records = spark.read.parquet(path)
    sizes = slot_sizes(records, slots)
    current = last_map(spark, map_path) if map_path else None
    slot_map = store_map(edit_map(sizes, shards, current), map_path or fresh_path(spark, "slot-map"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.join(slot_map, "slot").select("slot", "shard", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32")) - 1
    return (records.withColumn("within", within).join(F.broadcast(starts), "slot")
            .select("doc_id", "size", "text_crc32", F.col("slot").alias("virtual_slot"), "shard",
                    (F.col("start") + F.col("within")).alias("slot")))
