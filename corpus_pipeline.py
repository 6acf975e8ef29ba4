"""The training-corpus pipeline: filter, deduplicate, decontaminate and pack documents.

``run`` applies the stages in order to the stored ``documents``. Each stage is
written as Parquet and read back before the next, so a lost executor costs one
stage at most. Every stage but the last returns the columns it was given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.decontaminate import remove_contaminated
from adlens.llm.jobs import QUALITY_CUT, tokenizer_file
from adlens.llm.line_dedup import drop_repeats
from adlens.llm.packing import pack_documents
from adlens.llm.quality_rules import fit_rules
from adlens.llm.simhash_dedup import keep_one_per_group
from adlens.session import fresh_path
from adlens.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the rule ensemble, learned from the stored labels, accepts."""
    model = fit_rules(read_table(spark, base, "documents"), read_table(spark, base, "labels"), "quality")
    score = "quality__score"
    return model.add_score(docs, score).where(F.col(score) >= QUALITY_CUT).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    cut = drop_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return remove_contaminated(docs, read_table(spark, base, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of the documents, packed into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
