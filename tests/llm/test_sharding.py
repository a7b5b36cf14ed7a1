import zlib

import pytest
from pyspark.sql import functions as F

from rodovia.llm import sharding
from rodovia.llm.sharding import shard_documents, shard_slots
from tests.conftest import data_dir


def slots(docs, **changes):
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in shard_documents(docs, **changes).select("doc_id", "shard", "slot").collect()}


def test_slots_do_not_depend_on_input_order(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int") % 50).alias("text"))
    first = slots(docs, shards=5)
    assert slots(docs.orderBy(F.xxhash64("doc_id")).repartition(7), shards=5) == first
    assert slots(docs, shards=5, seed=12) != first
    in_order = sorted(first, key=first.get)
    assert sum(abs(a - b) == 1 for a, b in zip(in_order, in_order[1:])) < 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shards_are_whole_gapless_and_stay_put(spark, scale):
    rows = shard_slots(spark, data_dir(scale)).collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs.items()}
    for shard in range(24):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows) and any(r["grown_shard"] == 24 for r in rows)


def test_odd_rows(spark):
    """Made-up rows: null and repeated ids, null and empty texts, columns named like the result's."""
    rows = [(None, "a", 1), (None, "b", 1), (1, None, 1), (1, None, 1), (2, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shard_documents(docs, shards=2).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got) == [(0, "a"), (0, "b"), (1, ""), (1, ""), (2, "")]
    assert len({(r["shard"], r["slot"]) for r in got}) == 5
    assert shard_documents(docs.limit(0)).collect() == []


def test_shards_hold_whole_documents(spark, tmp_path, monkeypatch):
    rows = [(i, "x" * i, "site") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(sharding, "new_run_dir", lambda *_: f"{tmp_path}/shards")
    slots = {r["doc_id"]: r["shard"] for r in shard_slots(spark, str(tmp_path)).collect()}
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted((r["doc_id"], r["text"], r["source"]) for r in written) == rows
    assert {r["doc_id"]: r["shard"] for r in written} == slots
