"""Corpus jobs over stored tables: each takes (spark, base) and returns its whole result.

``base`` holds ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html) as ``<name>.parquet``. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.decontaminate import add_matches
from adlens.llm.language_id import fit_languages
from adlens.llm.lexical_search import search_items
from adlens.llm.line_dedup import remove_repeats
from adlens.llm.neighbours import nearest
from adlens.llm.packing import pack_documents
from adlens.llm.quality_rules import fit_rules
from adlens.llm.sharding import place_records
from adlens.llm.simhash_dedup import near_duplicate_groups
from adlens.llm.texts import held_out
from adlens.llm.token_alignment import token_alignment
from adlens.llm.token_counts import add_token_count, stored_vocabulary
from adlens.llm.toxicity import fit_toxicity
from adlens.llm.warc import archived_records, record_chunks, write_archives
from adlens.session import fresh_path
from adlens.sources.tables import read_table

QUALITY_CUT = 0.3
TOXICITY_CUT = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    test = held_out(0, 5)
    model = fit_rules(docs, labels.where(~test), "quality")
    return model.add_score(docs.select("doc_id", "text"), "score").select(
        "doc_id", test.alias("held_out"), "score",
        (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document: word counts and the items found."""
    docs, items = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    ids = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: F.coalesce(m["item_id"], F.lit("")))))
    return (add_matches(docs.select("doc_id", "text"), items)
            .select("doc_id", "found.n_words", "found.n_hit", ids.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return place_records(read_table(spark, base, "documents"), 40).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    test = held_out(1, 3)
    model = fit_toxicity(docs, labels.where(~test))
    return model.add_score(docs.select("doc_id", "text"), "score").select(
        "doc_id", test.alias("held_out"), "score",
        (F.col("score") >= TOXICITY_CUT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, base, "documents")
    test = held_out(0, 5)
    model = fit_languages(docs.where(~test).select("doc_id", "text", "lang"))
    return model.add_language(docs.select("doc_id", "text"), "found").select(
        "doc_id", test.alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    found = near_duplicate_groups(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    pieces = stored_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return add_token_count(docs, pieces).select("doc_id", "n_tokens")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and their offsets."""
    return remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every 20th vector."""
    return nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"),
                           tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all web pages, read the archives back and list their records."""
    pages = read_table(spark, base, "pages")
    records = pages.select(F.col("page_id").alias("key"), F.col("url").alias("address"), F.col("html").alias("payload"))
    archives = write_archives(record_chunks(records), fresh_path(spark, "pages"))
    kind = dict(pages.dtypes)["page_id"]
    return archived_records(archives).select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def benchmark_sources(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
