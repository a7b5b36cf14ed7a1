import numpy as np
import pyarrow as pa
import pytest

from rodovia.llm import words as w

TEXTS = ["a bb  a\tBB\n", None, "", "   ", "x", "é è y", "q" * 3000 + " z", "\x0bk\x0c", "end", "next\x1fone"]


@pytest.mark.parametrize("step", [3, 7, 1 << 19])
def test_words_match_bytes_split(monkeypatch, step):
    monkeypatch.setattr(w, "STEP", step)
    got = w.words_of(pa.array(TEXTS))
    ids = {}
    for row, text in enumerate(TEXTS):
        want = (text or "").encode().split()
        a, b = got.bounds[row], got.bounds[row + 1]
        assert [bytes(got.data[s:e]) for s, e in zip(got.starts[a:b], got.ends[a:b])] == want
        for word, h in zip(want, got.hashes[a:b]):
            assert ids.setdefault(word, h) == h
    assert len(set(ids.values())) == len(ids)


def test_lower_case_hashes_and_sliced_columns():
    got = w.words_of(pa.array(["skip", "Ab aB É é"]).slice(1), lower=True)
    assert got.hashes[0] == got.hashes[1] and got.hashes[2] != got.hashes[3]


def test_slices_keep_every_row():
    batch = pa.record_batch({"t": pa.array(["x" * n for n in (5, 0, 50, 3, 3)] + [None])})
    parts = list(w.slices(iter([batch]), "t", 10))
    assert [v for p in parts for v in p.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert max(p.num_rows for p in parts) < 6


def test_shingles_cover_runs():
    h = np.arange(6, dtype=np.uint64)
    s = w.shingles(np.concatenate((h, h)), 3)
    assert len(s) == 10 and s[0] == s[6] and len(w.shingles(h[:2], 3)) == 0
