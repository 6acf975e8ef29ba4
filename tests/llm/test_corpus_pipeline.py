"""The corpus pipeline, stage by stage and as a whole, on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import made_up

PASSAGE, ITEM = made_up(5000, 60), made_up(6000, 40)
SHOUTED = {i for i in range(300) if i % 3 == 0}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Made-up documents: a third shouted, a copy, a shared passage, a benchmark passage and odd rows.

    The words before the shared passage differ, so it is no longer than it looks.
    The last columns have names that the stages could use themselves.
    """
    texts = {i: made_up(1000 + i, 80) for i in range(300)}
    rows = [(i, t.upper() + "!!!" if i in SHOUTED else t) for i, t in texts.items()]
    rows += [(300, "  ".join(texts[1].split())), (301, f"{made_up(301, 80)} one\n{PASSAGE}"),
             (302, f"{made_up(302, 80)} two\n{PASSAGE}"), (303, f"{made_up(303, 80)} {ITEM}"),
             (304, None), (305, ""), (None, made_up(306, 80)), (307, made_up(307, 80)), (307, made_up(307, 80))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, None, "site", len(t or ""), 0.5, "kept", "kept") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "score double, first string, unit string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i not in SHOUTED), 0) for i in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, ITEM), (1, None), (2, "")],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def after(spark, base, stage):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = STAGES[stage](spark, docs, base)
    assert kept.schema.names == docs.schema.names
    return kept.collect()


def test_quality_stage_drops_shouted_documents_only(spark, base):
    kept = {r.doc_id for r in after(spark, base, "quality")}
    assert not kept & SHOUTED and set(range(300)) - SHOUTED <= kept


def test_one_document_of_each_group_of_copies_stays(spark, base):
    kept = sorted(str(r.doc_id) for r in after(spark, base, "near_duplicates"))
    # The null and the empty text are one group, and so are the two equal rows.
    assert kept == sorted(map(str, [*range(300), 301, 302, 303, 304, None, 307]))


def test_repeated_passage_leaves_the_later_document(spark, base):
    texts = {r.doc_id: r for r in after(spark, base, "repeated_passages")}
    assert PASSAGE in texts[301].text and texts[302].text == f"{made_up(302, 80)} two"
    assert texts[302].n_chars == len(texts[302].text) and texts[302].unit == "kept"


def test_only_the_document_with_a_benchmark_passage_goes(spark, base):
    kept = [r.doc_id for r in after(spark, base, "decontamination")]
    assert 303 not in kept and len(kept) == 308


def test_whole_pipeline_packs_what_the_stages_keep(spark, base):
    pieces = corpus_pipeline.run(spark, base).toPandas()
    ids = set(pieces["doc_id"].dropna().astype(int))
    assert not ids & (SHOUTED | {300, 303}) and set(range(300)) - SHOUTED <= ids
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 4096


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_empty_tables(spark, base, stage):
    docs = spark.read.parquet(f"{base}/documents.parquet").where("false")
    assert STAGES[stage](spark, docs, base).count() == 0
