"""A stored slot map is edited by later runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.llm import sharding


def test_later_runs_edit_the_stored_map(spark, tmp_path):
    path = str(tmp_path / "slot-map")
    assert sharding.last_map(spark, path) is None
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    runs = [sharding.place_records(docs, shards, 512, path).toPandas().set_index("doc_id").sort_index()
            for shards in (7, 7, 8)]
    assert (runs[0]["shard"] == runs[1]["shard"]).mean() > 0.95
    assert (runs[1]["shard"] != runs[2]["shard"]).mean() < 0.2
    for run, shards in zip(runs, (7, 7, 8)):
        sizes = run.groupby("shard")["size"].sum()
        assert len(sizes) == shards and sizes.max() < 1.1 * sizes.min()
        assert all(sorted(g) == list(range(len(g))) for _, g in run.groupby("shard")["slot"])
    stored = spark.read.parquet(path).groupBy("version").agg(F.countDistinct("slot").alias("slots")).collect()
    assert sorted(map(tuple, stored)) == [(1, 512), (2, 512), (3, 512)]
    assert sharding.last_map(spark, path).agg(F.min("version")).first()[0] == 3
