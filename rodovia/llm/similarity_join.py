"""Link documents whose sets of word n-grams are nearly the same, exactly.

An inverted index holds of each set only its first tokens: in an order with frequent tokens last, two
sets that are similar enough share one of them (prefix filter). The index lists are read in blocks by
set size, and a block without a partner of fitting size is skipped.

Lists meet in groups named after their smallest document, so each text is compared once per group and
not once per shared token. Within a group the overlaps of one set with all others are counted from the
group's own index; the overlaps of a highly similar set are then derived from that answer, by going
only through the lists of the tokens in which the two differ. Large groups are cut into blocks.

Documents with equal sets take part once. Links come out as a forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged
from rodovia.llm.words import FACTOR, mix, shingles, slices, words_of
from rodovia.operators.components import connected_components

#: Share of the token hashes (the smallest) whose documents are counted to find frequent tokens.
COUNTED = 0.2
FREQUENT = 8  # documents with a token
#: One in so many tokens is indexed beyond the prefix. Similar sets then share as many tokens, and sets
#: that share fewer with any other are left out.
EXTRA = 20
#: Most tokens told to every task, 8 bytes each; with more, the most frequent ones. Any set of tokens
#: gives the same links: it only decides how long the lists are.
MOST_TOLD = 500_000
ID_BITS = 33_554_393  # a prime
GROUP = 1024  # sets in one block of a group
SAMPLED = 0.3  # share of the token hashes compared before whole texts are


def token_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one has none."""
    words = words_of(texts, lower=True)
    codes, bounds = shingles(words.hashes, n), words.bounds
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = codes[a:b - n + 1] if b - a >= n else shingles(words.hashes[a:b], b - a) + FACTOR if b > a else codes[:0]
        own = np.sort(own)
        out.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return out


def summarise(n: int):
    """Size and a hash of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = token_sets(batch.column("text"), n)
            code = mix(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64) + FACTOR)
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(code.astype(np.int64))], names=["doc_id", "size", "code"])

    return run


def counted_tokens(n: int):
    """The tokens of each document among those that are counted."""
    limit = np.uint64(int(COUNTED * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            low = [s[:np.searchsorted(s, limit)] for s in token_sets(batch.column("text"), n)]
            yield pa.record_batch([np.concatenate(low).astype(np.int64)], names=["token"])

    return run


def index_entries(n: int, threshold: int, frequent: np.ndarray):
    """``token, doc_id, size`` for the first tokens of each document's set, ``frequent`` ones last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, first = token_sets(batch.column("text"), n), []
            for s in sets:
                length = len(s) - -(-threshold * len(s) // 100) + max(1, len(s) // EXTRA) if len(s) else 0
                if len(s) and len(frequent):
                    late = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                    s = np.concatenate((s[~late][:length], s[late][:length]))
                first.append(s[:length])
            times = [len(x) for x in first]
            yield pa.record_batch([np.concatenate(first).astype(np.int64), np.repeat(batch.column("doc_id").to_numpy(), times),
                                   np.repeat([len(s) for s in sets], times).astype(np.int32)], names=["token", "doc_id", "size"])

    return run


def _index(sets: list[np.ndarray]) -> tuple[list[np.ndarray], Callable[[np.ndarray], np.ndarray]]:
    """The tokens of each set that others have too, and a function counting how many of some tokens each set has."""
    tokens, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(at)[at] > 1 if len(at) else at
    at, owner = at[common], owner[common]
    own = np.split(at, np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
    order = np.argsort(at, kind="stable")
    holders, first = owner[order], np.searchsorted(at[order], np.arange(len(tokens) + 1)).tolist()

    def overlaps(some: np.ndarray) -> np.ndarray:
        parts = [holders[first[t]:first[t + 1]] for t in some.tolist()]
        return np.bincount(np.concatenate(parts), minlength=len(sets)) if parts else np.zeros(len(sets), np.int64)

    return own, overlaps


def hopeful(samples: list[np.ndarray], spare: np.ndarray) -> np.ndarray:
    """Which sets may have a similar partner: neither misses more of the other's sampled tokens than
    ``spare``, all that it may miss."""
    sizes, found = np.array([len(s) for s in samples]), np.zeros(len(samples), bool)
    own, overlaps = _index(samples)
    for x in range(len(samples)):
        if not found[x]:
            shared = overlaps(own[x])
            partner = (sizes - shared <= spare) & (sizes[x] - shared <= spare[x])
            partner[x] = False
            if partner.any():
                found[partner] = found[x] = True
    return found


def linked(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set the first set of its linked component."""
    sizes, label = np.array([len(s) for s in sets]), np.arange(len(sets))
    own, overlaps = _index(sets)

    def join(x: int, shared: np.ndarray) -> None:
        partner = 100 * shared >= threshold * (sizes + sizes[x] - shared)
        partner[x] = True
        old = np.unique(label[partner])
        if len(old) > 1:
            label[np.isin(label, old)] = old[0]

    todo = np.ones(len(sets), bool)
    for lead in range(len(sets)):
        if not todo[lead]:
            continue
        answer = overlaps(own[lead])
        join(lead, answer)
        todo[lead] = False
        # Derive the answers of the sets most like this one; the others wait for a closer one.
        for x in np.flatnonzero(todo & (4 * answer >= 3 * np.maximum(sizes, sizes[lead]))).tolist():
            if not label.any():
                return label
            gone = np.setdiff1d(own[lead], own[x], assume_unique=True)
            new = np.setdiff1d(own[x], own[lead], assume_unique=True)
            join(x, answer - overlaps(gone) + overlaps(new))
            todo[x] = False
    return label


def _by_task(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], list]) -> Iterator[tuple[int, np.ndarray, list]]:
    """Task, document ids and items of each group with at least two members; rows come sorted by ``task``."""
    tasks, ids, items = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def whole(end: int) -> Iterator[tuple[int, np.ndarray, list]]:
        edges = [0, *(np.flatnonzero(tasks[1:end] != tasks[:max(end - 1, 0)]) + 1).tolist(), end]
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                yield int(tasks[a]), ids[a:b], items[a:b]

    for batch in batches:
        tasks = np.append(tasks, batch.column("task").to_numpy())
        ids = np.append(ids, batch.column("doc_id").to_numpy())
        items += read(batch)
        done = int((tasks == tasks[-1]).argmax())  # the last group may go on
        yield from whole(done)
        tasks, ids, items = tasks[done:], ids[done:], items[done:]
    yield from whole(len(tasks))


def id_bits(ids: DataFrame) -> np.ndarray:
    """A bit for every possible remainder of ``doc_id`` by ID_BITS, set for those that occur: 4 MB at any
    number of ids. Documents without their bit needn't be read further."""
    bit = F.pmod("doc_id", F.lit(ID_BITS))
    rows = (ids.groupBy(F.floor(bit / 32768).cast("int").alias("page"))
            .agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect())
    bits = np.zeros((ID_BITS // 32768 + 1, 4096), np.uint8)
    for r in rows:
        bits[r.page] = np.frombuffer(r.bits, np.uint8)
    return bits.reshape(-1)


def wanted(bits: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.column("doc_id").to_numpy() % ID_BITS
        batch = batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
        if batch.num_rows:
            yield batch


def sample_tokens(n: int, threshold: int, bits: np.ndarray):
    """A sample of each wanted document's tokens, always of the same ones, and how many tokens it may miss."""
    limit = np.uint64(int(SAMPLED * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(wanted(bits, batches), "text"):
            sets = token_sets(batch.column("text"), n)
            spare = [len(s) - -(-threshold * len(s) // 100) for s in sets]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spare, pa.int32()), pa.array(
                [s[:np.searchsorted(s, limit)].astype(np.uint32).tobytes() for s in sets])], names=["doc_id", "spare", "sample"])

    return run


def keep_hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of a group that may have a partner there."""

    def read(batch: pa.RecordBatch) -> list:
        return list(zip(batch.column("spare").to_pylist(), batch.column("sample").to_pylist()))

    for task, ids, items in _by_task(batches, read):
        found = hopeful([np.frombuffer(x, np.uint32) for _, x in items], np.array([s for s, _ in items]))
        if found.any():
            yield pa.record_batch([np.full(int(found.sum()), task), ids[found]], names=["task", "doc_id"])


def link_groups(n: int, threshold: int):
    """Links (a forest) among the documents of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, sets in _by_task(slices(batches, "text"), lambda batch: token_sets(batch.column("text"), n)):
            label = linked(sets, threshold)
            moved = np.flatnonzero(label != np.arange(len(ids)))
            if len(moved):
                yield pa.record_batch([ids[label[moved]], ids[moved]], names=["a", "b"])

    return run


def similarity_links(docs: DataFrame, summary: DataFrame, n: int, threshold: int) -> DataFrame:
    """Edges ``a, b`` that connect exactly the documents linked by similarity, for one document of each set."""
    counts = (docs.select("text").mapInArrow(counted_tokens(n), "token long").groupBy("token").count()
              .where(F.col("count") >= FREQUENT))
    told = [r.token for r in counts.orderBy(F.desc("count"), "token").limit(MOST_TOLD).collect()]
    frequent = np.sort(np.array(told, np.int64).astype(np.uint64))
    entries = staged(docs.mapInArrow(index_entries(n, threshold, frequent), "token long, doc_id long, size int"), "join-index")
    lists = staged(entries.groupBy("token").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
                   .where("head != last").select("token", "head"), "join-lists")
    first = summary.where("size > 0").groupBy("code").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    band = F.floor(F.log("size") / F.log(F.lit(100 / (threshold - 0.5)))).cast("int")
    shared = staged(entries.join(lists, "token").groupBy("head", "doc_id", "size").count(), "join-members")
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * threshold / 100) / EXTRA))
    enough = (shared.groupBy("doc_id", "size").agg(F.sum("count").alias("shared")).where(F.col("shared") >= least)
              .select("doc_id").join(first, "doc_id"))
    members = staged(shared.select("head", "doc_id", band.alias("band")).join(enough, "doc_id"), "join-members")
    # A member stays if its block of sizes or a neighbouring one has another member.
    filled = members.groupBy("head", "band").count()
    around = (filled.select("head", F.explode(F.array(*[F.col("band") + d for d in (-1, 0, 1)])).alias("band"), "count")
              .groupBy("head", "band").agg(F.sum("count").alias("partners")).where("partners > 1"))
    members = members.join(around, ["head", "band"]).select("head", "doc_id")
    return _groups(docs, staged(members, "join-members"), n, threshold)


def _groups(docs: DataFrame, members: DataFrame, n: int, threshold: int) -> DataFrame:
    """Compare the members of each group. A group of several blocks is compared by pairs of blocks."""
    blocks = F.ceil(F.col("members") / GROUP).cast("int")
    sizes = members.groupBy("head").agg(F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # With several blocks, each pair of blocks is a task, which also compares the documents within them.
    tasks = (members.join(sizes.select("head", blocks.alias("blocks")), "head").withColumn("own", own)
             .select("head", "doc_id", "blocks", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .where("blocks = 1 OR own != other")
             .select("doc_id", F.xxhash64("head", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    # Most members only share a passage. Samples of their tokens rule them out before texts are moved.
    tasks = staged(tasks, "join-tasks")
    samples = docs.mapInArrow(sample_tokens(n, threshold, id_bits(tasks)), "doc_id long, spare int, sample binary")
    tasks = staged(samples.join(tasks, "doc_id").select("task", "doc_id", "spare", "sample").repartition("task")
                   .sortWithinPartitions("task", "doc_id").mapInArrow(keep_hopeful, "task long, doc_id long"), "join-tasks")
    bits = id_bits(tasks)
    texts = docs.mapInArrow(lambda batches: wanted(bits, batches), "doc_id long, text string")
    return (texts.join(tasks, "doc_id").select("task", "doc_id", "text").repartition("task")
            .sortWithinPartitions("task", "doc_id").mapInArrow(link_groups(n, threshold), "a long, b long"))


def similar_documents(docs: DataFrame, n: int = 4, threshold: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link if their sets of ``n``-word runs (A-Z in lower case; a shorter text is one run) have a
    Jaccard similarity of at least ``threshold`` percent; ``component_id`` is the smallest id reachable
    over links. Null and empty texts have no runs and link with nothing. Rows with a null id count
    as documents without links."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    summary = staged(known.mapInArrow(summarise(n), "doc_id long, size long, code long"), "join-sets")
    same = summary.where("size > 0").groupBy("code").agg(F.min("doc_id").alias("first"))
    component = connected_components(similarity_links(known, summary, n, threshold))
    found = (summary.where("size > 0").select("doc_id", "size", "code").join(same, "code")
             .join(component, F.col("first") == F.col("node"), "left")
             .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")))
    alone = summary.where("size = 0").select("doc_id", "size", "doc_id")
    unknown = docs.where("doc_id IS NULL OR text IS NULL").select("doc_id", F.lit(0).cast("long"), "doc_id")
    return found.union(alone).union(unknown)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word runs."""
    return similar_documents(read_corpus(spark, tables_dir))
