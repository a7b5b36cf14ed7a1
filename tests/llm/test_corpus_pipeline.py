import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline as cp


def test_every_stage_takes_effect(spark, sf_dir):
    docs = first = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in cp.STAGES:
        docs = cp.staged(stage(spark, docs, sf_dir), "pipeline-test")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != cp.STAGES[-1][0]:
            assert docs.columns == first.columns
    assert ids[0] > ids[1] > ids[2] > ids[3] and ids[3] >= ids[4] == ids[5]
    assert len(ids[3]) > 0.7 * len(ids[0])
    places = docs.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m"))
    assert places.where("n != d OR m != n - 1").count() == 0
    changed = docs.join(first.select("doc_id", F.col("text").alias("before")), "doc_id").where("NOT text <=> before")
    assert changed.isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (None, "", "en", "s", 0), (2, "a b", None, "s", 3)]])
def test_odd_tables(spark, sf_dir, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, sf_dir)
    assert docs.count() <= len(rows)
