"""Sets of items that many baskets hold together, by parallel FP-growth."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import ensure_checkpoint_dir

MIN_SHARE = 0.001
MIN_BASKETS = 5


def frequent_sets(pairs: DataFrame, min_share: float = MIN_SHARE, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """(items, baskets, lift) of each set of two or more items that is frequent.

    ``pairs`` holds (basket, item). A set is frequent if at least ``min_share``
    of all baskets, and at least ``min_baskets``, hold all of it. ``lift`` is the
    share of baskets with the set, over what chance would give.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    baskets = pairs.groupBy("basket").agg(F.collect_set("item").alias("items")).checkpoint()
    total = baskets.count()
    # The share is set half a basket low, so rounding can't raise the number needed.
    least = max(min_baskets, math.ceil(min_share * total), 1)
    miner = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, total)))
    found = miner.fit(baskets).freqItemsets.where(F.col("freq") >= least).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).checkpoint()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("baskets") / total).alias("share"))
    return (found.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("item"))
            .join(single, "item").groupBy("items", "baskets").agg(F.product("share").alias("chance"))
            .select("items", "baskets", (F.col("baskets") / total / F.col("chance")).alias("lift")))
