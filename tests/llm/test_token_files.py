import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rodovia.llm import token_files as tf

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [[], [5], [7] * 128, list(range(300)), [1, 2**32 - 1] * 100, [0] * 127 + [49407, 3]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (tf.unpack(tf.pack(ids), len(ids)) == ids).all()


def test_random_blocks_round_trip():
    rng = np.random.default_rng(1)
    ids = (rng.zipf(1.3, 50_001) % 49_408).astype(np.uint32)
    assert (tf.unpack(tf.pack(ids), len(ids)) == ids).all()


# Invented text with the characters on which tokenizers split in unlike ways.
ODD = ["it's 'S fine'll", "a b c 3.14,15 x2y", "ÉtÉ × 3÷6 a×b é Éx", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b <b>",
       "你好，世界 «no»,… wow!?! #$% --- \U0001f600x", "İIı ΣΣ ς", "\x1c\x1f a\x00b", None, "", "  \n ", "word " * 9000]


def test_files_match_direct_encoding(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10**9 - i, t) for i, t in enumerate(ODD)] + [(None, "none")], "doc_id long, text string")
    docs = docs.unionByName(odd).withColumn("part", F.lit("clash")).repartition(4)
    path = tf.new_run_dir(spark, "token-test")
    with open(VOCABULARY, "rb") as f:
        tf.write_token_files(docs, path, f.read())
    got = {r.doc_id: r for r in tf.read_token_files(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in tf.read_token_files(spark, path, with_ids=False).collect()}
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    encoded = Tokenizer.from_file(VOCABULARY).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    start = 0
    for row, want in zip(rows, encoded):
        ids = np.array([*want.ids, 1], "<u4")
        assert np.frombuffer(got[row.doc_id].ids, "<u4").tolist() == ids.tolist(), row.text[:80]
        assert (got[row.doc_id].start, got[row.doc_id].n_tokens) == (start, len(ids))
        assert sums[row.doc_id] == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_empty_table(spark):
    path = tf.new_run_dir(spark, "token-test")
    with open(VOCABULARY, "rb") as f:
        tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, f.read())
    assert tf.read_token_files(spark, path).collect() == []
