"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The smallest values of many universal hash functions sign each document's set of
shingles. Bands of the signature propose groups of documents that may be alike; within a
group, signatures rule out most pairs and full sets confirm the rest; connected components
of the confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuetables.llm.common import WordHashes, byte_values, mixed, small_batches, sorted_groups, stored, words
from queuetables.llm.components import connected_components

BANDS, ROWS = 48, 8  # of two sets with similarity 0.8, one pair in 6,600 shares no band
SKETCH = 64  # minima kept, a byte each, to compare documents of a group
BLOCK_SHINGLES = 4_000_000  # shingles of a group that one task holds of each side
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>, near array<long>"


def shingles(tokens: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of fewer words, the whole run."""
    if not tokens:
        return np.empty(0, np.uint64)
    h = hashes.of(tokens)
    size = min(size, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _STEP + h[k : len(h) - size + 1 + k]
    return np.unique(mixed(out))


def hash_family(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    n = BANDS * ROWS
    return (rng.integers(0, 2**31, n, np.uint32) * 2 + 1)[:, None], rng.integers(0, 2**32, n, np.uint32)[:, None]


def minima(items: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of every hash function over ``items``."""
    a, b = family
    x = (items >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(a), 2**32 - 1, np.uint32)
    for k in range(0, len(x), 512):
        values = a * x[k : k + 512]
        values += b
        np.minimum(out, values.min(axis=1), out=out)
    return out


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sign documents; a band's key goes on only with the first document of the batch to have it.

    The others name that document in ``near``, so a band that very many documents share
    costs one row a batch.
    """
    hashes, family = WordHashes(), hash_family()
    for batch in batches:
        ids, sizes, sets, sketches, signed, minimum = [], [], [], [], [], []
        for k, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), byte_values(batch.column(1)))):
            items = shingles(words(text), size, hashes)
            ids.append(doc)
            sizes.append(len(items))
            digest = xxhash.xxh3_128_digest(items.tobytes())
            sets.append(np.frombuffer(digest, np.int64))
            if len(items) and doc is not None:
                low = minima(items, family)
                signed.append(k)
                minimum.append(low)
                sketches.append((low[:SKETCH] >> np.uint32(13)).astype(np.uint8).tobytes())
            else:
                sketches.append(None)
        bands = [[] for _ in ids]
        near = [set() for _ in ids]
        if signed:
            low = np.stack(minimum).astype(np.uint64).reshape(len(signed), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signed), BANDS)) + np.uint64(1)
            for r in range(ROWS):
                keys = mixed(keys * _STEP + low[:, :, r])
            keys = keys.view(np.int64)
            _, first, group = np.unique(keys.ravel(), return_index=True, return_inverse=True)
            leader = first[group.ravel()].reshape(keys.shape) // BANDS
            own = leader == np.arange(len(signed))[:, None]
            for row, k in enumerate(signed):
                bands[k] = keys[row][own[row]]
                near[k] = {ids[signed[x]] for x in np.unique(leader[row][~own[row]])}
        pairs = np.array(sets, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(pairs[:, 0]),
                pa.array(pairs[:, 1]),
                pa.array(sketches, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array([sorted(x) for x in near], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands", "near"],
        )


def confirmed_links(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of a group that are connected at ``percent`` similarity.

    Walks the graph from document to document; each one is compared with those that no
    document reached so far. A document whose sketch agrees in less than half as many
    places as the threshold asks for, plus a tenth, can't be that similar and is passed over.
    """
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    parts = np.split(codes, ends[:-1])
    present = np.zeros(codes.max() + 1, np.int32)
    left = np.arange(len(sets))
    queue: list[int] = []
    links = []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        u = queue.pop()
        alike = (sketches[left] == sketches[u]).mean(axis=1) >= percent / 160
        alike &= 100 * np.minimum(sizes[left], sizes[u]) >= percent * np.maximum(sizes[left], sizes[u])
        near = left[alike]
        if not len(near):
            continue
        present[parts[u]] = 1
        shared = np.array([present[parts[v]].sum() for v in near])
        present[parts[u]] = 0
        found = near[100 * shared >= percent * (sizes[near] + sizes[u] - shared)]
        links += [(u, int(v)) for v in found]
        queue += found.tolist()
        left = left[~np.isin(left, found)]
    return links


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()

    def with_sets():
        """Texts go as soon as they are shingled."""
        for b in batches:
            sets = [shingles(words(t), size, hashes).tobytes() for t in byte_values(b.column("text"))]
            yield b.drop_columns(["text"]).append_column("items", pa.array(sets, pa.large_binary()))

    def linked():
        for group in sorted_groups(with_sets(), ["candidates", "side_a", "side_b"]):
            if group.num_rows > 1:
                ids = group.column("doc_id").to_numpy()
                sets = [np.frombuffer(x, np.uint64) for x in group.column("items").to_pylist()]
                sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
                for u, v in confirmed_links(sets, sketches, percent):
                    yield ids[u], ids[v]

    out: list[tuple[int, int]] = []
    for link in linked():
        out.append(link)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, itself included) and ``kept`` (it is that smallest one).

    A document with fewer words than a shingle has one shingle, all its words. Null, empty
    and blank texts have none and are linked with nothing. Rows without a doc_id belong to
    their copies' component, if any has an id. Rows that repeat a doc_id share its links. Exact copies are compared once, however many there are; groups too
    large for one task are compared block by block.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(partial(_sign, size=shingle_words), _SIGNED), "signed")

    buckets = signed.select("doc_id", F.explode("bands").alias("band"))
    first = F.first("doc_id").over(Window.partitionBy("band").orderBy("doc_id"))
    proposed = buckets.select(F.col("doc_id").alias("a"), first.alias("b")).where("a <> b")
    proposed = proposed.union(signed.select(F.col("doc_id").alias("a"), F.explode("near").alias("b")))
    candidates = connected_components(proposed).withColumnsRenamed({"node": "doc_id", "component": "candidates"})

    # one document stands for all that have the same set of shingles
    full = signed.where("n_shingles > 0 and doc_id is not null")
    same = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    grouped = full.select("doc_id", "n_shingles", "sketch").join(candidates, "doc_id")
    grouped = grouped.join(same.select(F.col("first_id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    members = stored(grouped, "members")
    totals = members.groupBy("candidates").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    totals = totals.where("n > 1").select("candidates", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))"))
    placed = members.drop("n_shingles").join(totals, "candidates").withColumn("block", block)
    sides = [F.least("block", "other").alias("side_a"), F.greatest("block", "other").alias("side_b")]
    placed = placed.join(texts, "doc_id")
    placed = placed.withColumn("other", other).select("candidates", *sides, "doc_id", "sketch", "text")
    keys = ["candidates", "side_a", "side_b"]
    links = placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        partial(_confirm, size=shingle_words, percent=percent), "a long, b long"
    )
    reached = connected_components(links).withColumnRenamed("node", "first_id")

    groups = same.join(reached, "first_id", "left")
    groups = groups.select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
