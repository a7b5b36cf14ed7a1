from collections import defaultdict

import pytest

from rodovia.llm import boilerplate


def expected(rows, min_sites):
    """Each document without the lines that stand on ``min_sites`` sites or more, by plain Python."""
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(" "):
                sites[line.strip(" ")].add(site)
    out = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(sites[x.strip(" ")]) < min_sites]
        out.append((i, text if text is None else "\n".join(kept), 0 if text is None else len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("min_sites", [2, 3, 10])
def test_stored_documents(spark, sf_dir, min_sites):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "source").collect()]
    got = boilerplate.remove_shared_lines(docs, min_sites).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, min_sites)


def test_spread_around_the_threshold(spark):
    """Invented lines on 30 to 70 sites, with a threshold of 50; repeats on one site count once."""
    rows = [(k, "\n".join(f"line {n}" for n in range(30, 70) if k < n), f"site {k}") for k in range(70)]
    rows += [(100 + k, "only here\n\n only here ", "one") for k in range(80)] + [(200, None, "one"), (201, "", None), (202, "line 69", None)]
    rows += [(None, "line 60\nown", "site 1"), (0, rows[0][1], "site 0")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, line int")
    got = boilerplate.remove_shared_lines(docs, 50)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, 50)
    assert boilerplate.remove_shared_lines(docs.limit(0), 50).collect() == []
