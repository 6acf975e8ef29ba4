"""Click prediction: how likely a shown ad is to be clicked, from the tags its event earns."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import tags as T
from adlens.plans.common import dictionary, dictionary_lines, events, stop_words
from adlens.plans.profiles import profile_rules
from adlens.session import fresh_path
from adlens.sinks.files import write_parquet

# Tags are hashed into this many features.
FEATURES = 1 << 18
# Strength of the pull towards the overall click share, in learning rows: a tag
# on far fewer rows than this hardly moves a prediction.
PRIOR_ROWS = 20.0


def held_out() -> Column:
    """True for about a fifth of the events; exact repeats fall on the same side."""
    return F.pmod(F.xxhash64("sessionid", "requestdate", "ip", "imei", "appid"), F.lit(5)) == 0


def event_tags() -> Column:
    """The event's distinct profile tags, sorted; ``stop_list`` holds the stop words."""
    def counts(e: Column) -> Column:
        return e["tag"].isNotNull() & (e["word"].isNull() | (
            T.keyword_length_ok(e["word"]) & ~F.array_contains(F.col("stop_list"), e["word"])))

    earned = F.filter(F.concat(*profile_rules()), counts)
    return F.array_sort(F.array_distinct(F.transform(earned, lambda e: e["tag"])))


def shown_ads(spark: SparkSession, base: str) -> DataFrame:
    """(sessionid, clicked, held_out, tags) of every effective impression and click."""
    shown = events(spark, base).where("iseffective = 1 and requestmode in (2, 3)")
    log = T.with_app_names(shown, dictionary(spark, base), dictionary_lines(spark, base))
    listed = log.withColumn("stop_list", stop_words(spark, base).agg(F.collect_set("word")).scalar())
    return listed.select("sessionid", (F.col("requestmode") == 3).cast("int").alias("clicked"),
                         held_out().alias("held_out"), event_tags().alias("tags"))


def click_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Every shown ad with its predicted chance of a click.

    A ridge-penalised logistic regression on hashed tags, fitted on the rows that
    are not held out. If those are all clicks or all without, every row gets
    their smoothed click share.
    """
    path = fresh_path(spark, "shown_ads")
    write_parquet(shown_ads(spark, base), path)
    rows = HashingTF(numFeatures=FEATURES, binary=True, inputCol="tags", outputCol="features").transform(
        spark.read.parquet(path))
    learning = rows.where(~F.col("held_out"))
    count, clicks = learning.agg(F.count("clicked"), F.coalesce(F.sum("clicked"), F.lit(0))).first()
    if clicks in (0, count):
        chance = F.lit((clicks + 0.5) / (count + 1))
    else:
        # Unscaled features let the penalty weigh most on rare tags.
        model = LogisticRegression(labelCol="clicked", regParam=PRIOR_ROWS / count, standardization=False,
                                   maxIter=50).fit(learning)
        rows = model.transform(rows)
        chance = vector_to_array("probability")[1]
    return rows.select("sessionid", "clicked", "held_out", chance.alias("p_click"))
