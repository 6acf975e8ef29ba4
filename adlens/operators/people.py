"""People behind device ids, without the ids that many devices share.

A placeholder such as an all-zero id stands beside the ids of many devices. An
id that meets more than a few different ids of one other kind is therefore taken
as shared, and links nobody. The rest falls into people by connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.session import ensure_checkpoint_dir

MAX_PARTNERS = 3


def id_kind(prefixed: Column) -> Column:
    return F.substring_index(prefixed, ": ", 1)


def shared_ids(holders: DataFrame, max_partners: int = MAX_PARTNERS) -> DataFrame:
    """Ids that stand beside more than ``max_partners`` ids of one other kind.

    ``holders`` has a row (ids, id) per id of each distinct set of ids that one
    event held. A set has at most one id of a kind, so only ids in more than
    ``max_partners`` sets need a closer look.
    """
    often = holders.groupBy("id").count().where(F.col("count") > max_partners).select("id")
    beside = (holders.join(often, "id").select("id", F.explode("ids").alias("partner"))
              .where(id_kind(F.col("partner")) != id_kind(F.col("id"))).distinct())
    return (beside.groupBy("id", id_kind(F.col("partner")).alias("kind")).count()
            .where(F.col("count") > max_partners).select("id").distinct())


def people(id_sets: DataFrame, max_partners: int = MAX_PARTNERS) -> DataFrame:
    """(id, person) of every id in ``id_sets`` (ids: those of one event).

    ``person`` is the smallest id of the person's, and null for shared ids.
    """
    ensure_checkpoint_dir(id_sets.sparkSession)
    sets = id_sets.distinct().withColumn("set", F.monotonically_increasing_id()).checkpoint()
    holders = sets.select("set", "ids", F.explode("ids").alias("id"))
    shared = shared_ids(holders, max_partners).checkpoint()
    own = holders.select("set", "id").join(shared, "id", "left_anti")
    edges = own.select("id", F.min("id").over(Window.partitionBy("set")).alias("first")).distinct().checkpoint()
    labels = connected_components(edges.select("id"), edges, src="first", dst="id")
    return labels.withColumnRenamed("component", "person").unionByName(
        shared.withColumn("person", F.lit(None).cast("string")))
