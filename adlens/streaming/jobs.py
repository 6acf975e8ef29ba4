"""Running region counts, region KPIs and user profiles over a log stream.

The log is read as a stream of Parquet files, all that have arrived in one
batch unless the caller sets a limit. Totals live in the streaming state store under the
checkpoint location, so a stopped job resumes where it left off; results go
to a ``KeyedChangeLog``. ``run_until_caught_up`` processes everything that
has arrived and returns, which is how a scheduled job drives the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.identity import is_identified, primary_id
from adlens.functions.log import clean_log
from adlens.operators import tags as T
from adlens.operators.kpi import KPI_COLUMNS, kpi_flag_columns, sum_kpis
from adlens.operators.profiles import profile_maps
from adlens.plans.common import dictionary, dictionary_lines, stop_word_lines, stop_words
from adlens.plans.profiles import DEFAULT_DAY, profile_rules, serialized_profiles
from adlens.session import fresh_path
from adlens.sources.tables import table_path
from adlens.streaming.changelog import KeyedChangeLog

REGION = ["provincename", "cityname"]


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log stored at ``path``, one file or a folder that files arrive in, as a stream."""
    path = path.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only through a pattern; this one matches just ``path``.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_until_caught_up(updates: DataFrame, sink, checkpoint: str) -> None:
    """Process every file that has arrived, then stop; ``sink`` has ``write_batch``."""
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink.write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def region_count_updates(stream: DataFrame) -> DataFrame:
    return (clean_log(stream).groupBy(*REGION)
            .agg(F.count(F.lit(1)).alias("cnt")))


def region_kpi_updates(stream: DataFrame) -> DataFrame:
    return (clean_log(stream).select(*REGION, *kpi_flag_columns("funnel"))
            .groupBy(*REGION).agg(*sum_kpis()))


def user_tag_updates(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    keyed = (clean_log(stream).where(is_identified())
             .withColumn("user_key", primary_id()).where(F.col("user_key").isNotNull()))
    log = T.with_app_names(keyed, dictionary(spark, base, "whitespace"),
                           dictionary_lines(spark, base))
    rows = T.tag_rows(log, ["user_key"], profile_rules(channel=True), stop_words(spark, base),
                      stop_word_lines(spark, base))
    return rows.groupBy("user_key", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def state_paths(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    """Where a stream keeps its checkpoint and its table."""
    root = state or fresh_path(spark, name)
    return f"{root}/checkpoint", f"{root}/table"


def region_counts_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Event counts per province and city, kept up to date as log files arrive."""
    checkpoint, table = state_paths(spark, "region_counts_stream", state)
    sink = KeyedChangeLog(table, REGION)
    run_until_caught_up(region_count_updates(log_stream(spark, table_path(base, "ad_events"))), sink, checkpoint)
    return sink.current(spark, "provincename string, cityname string, cnt long")


def kpi_by_region_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Funnel KPIs per province and city, kept up to date as log files arrive."""
    checkpoint, table = state_paths(spark, "kpi_by_region_stream", state)
    sink = KeyedChangeLog(table, REGION)
    run_until_caught_up(region_kpi_updates(log_stream(spark, table_path(base, "ad_events"))), sink, checkpoint)
    counts = ", ".join(f"{k} long" for k in KPI_COLUMNS[:7])
    return sink.current(spark, f"provincename string, cityname string, {counts}, "
                               "ad_spend double, ad_cost double")


class ProfileStoreSink:
    """Streaming sink for user profiles.

    Each micro-batch holds the new totals of the (user, tag) pairs it
    changed. They go to an entry log; then the full profile of every changed
    user is rendered from the entry log and written to a profile store log
    keyed by (user_key, day). Both writes are per-epoch partitions, so a
    replayed batch rewrites the same rows.
    """

    ENTRY_SCHEMA = "user_key string, tag string, weight long"
    PROFILE_SCHEMA = "user_key string, day string, tags string"

    def __init__(self, root: str, day: str):
        self.entries = KeyedChangeLog(f"{root}/entries", ["user_key", "tag"])
        self.profiles = KeyedChangeLog(f"{root}/profiles", ["user_key", "day"])
        self.day = day

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            self.entries.write_batch(batch, epoch_id)
            spark = batch.sparkSession
            changed = batch.select("user_key").distinct()
            current = (self.entries.current(spark, self.ENTRY_SCHEMA)
                       .join(changed, "user_key", "left_semi"))
            self.profiles.write_batch(serialized_profiles(current, self.day), epoch_id)
        finally:
            batch.unpersist()

    def current_entries(self, spark: SparkSession) -> DataFrame:
        return self.entries.current(spark, self.ENTRY_SCHEMA)

    def current_profiles(self, spark: SparkSession) -> DataFrame:
        return self.profiles.current(spark, self.PROFILE_SCHEMA)


def user_profiles_stream(spark: SparkSession, base: str, day: str = DEFAULT_DAY,
                         state: str | None = None) -> DataFrame:
    """Per-user tag profiles, kept up to date as log files arrive.

    The streaming state holds one running weight per (user, tag), so a user
    holding many events is spread over many state keys. Changed profiles are
    upserted into the profile store log; the result is read from the entries.
    """
    checkpoint, table = state_paths(spark, "user_profiles_stream", state)
    sink = ProfileStoreSink(table, day)
    run_until_caught_up(user_tag_updates(spark, log_stream(spark, table_path(base, "ad_events")), base), sink, checkpoint)
    return profile_maps(sink.current_entries(spark), day)
