"""Exact ranked search: the documents that match short texts best, by weighted shared terms.

A term counts for more the fewer documents hold it, and the more often a document holds it
for its length. Searched items and documents both form trees of groups. A group holds the largest
value that any member has for each term, so the product of two groups is at least the score of
every pair in them. Where it stays below the weakest k-th best score of the group's items, the
whole pair of groups is skipped. All sums are of whole numbers below 2 ** 53, which doubles hold exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuetables.llm.common import byte_values, small_batches, stored

BLOCK_ITEMS, BLOCK_TERMS = 500, 16_000  # about as many items, with as many terms, are searched in one go
FAN = 8  # members of a group
CELLS = 4_000_000  # documents times terms that a task holds as a matrix
FIRST = 64  # one document in so many gives the scores to beat
NO_ID = -(2**63)  # stands for a null doc_id
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split() if text else []


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [set(terms(t)) for t in byte_values(batch.column("text"))]
        rows = pa.array([k for k, f in enumerate(found) for _ in f], pa.int32())
        held = pa.array([t for f in found for t in f], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(rows), held], names=["item_id", "term"])


def _term_counts(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """For each text with a term: its length in terms, and how often it holds those in ``numbers``."""
    for batch in batches:
        texts = [*map(terms, byte_values(batch.column("text")))]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        found = np.fromiter(map(numbers.get, chain.from_iterable(texts), repeat(-1)), np.int64, int(sizes.sum()))
        cells = np.repeat(np.arange(len(texts)), sizes) * len(numbers) + found
        cells, counts = np.unique(cells[found >= 0], return_counts=True)
        ends = np.searchsorted(cells, np.arange(len(texts) + 1) * len(numbers)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (cells % len(numbers), counts)]
        rows = pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes), *lists], names=["doc", "size", "terms", "counts"])
        yield rows.filter(pa.array(sizes > 0))


def _leading_first(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """An order of rows in which those led by the same term are neighbours."""
    return np.argsort((values * weights).argmax(axis=1), kind="stable")


def _tree(values: np.ndarray, merge: np.ufunc) -> list[np.ndarray]:
    """The rows, then groups of ``FAN`` neighbours merged, groups of these, and so on up to one."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(merge.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
    return levels


def _members(groups: np.ndarray, below: int) -> np.ndarray:
    """The rows of the level below, which has ``below`` rows, that form ``groups``."""
    rows = (groups[:, None] * FAN + np.arange(FAN)).ravel()
    return rows[rows < below]


class Items:
    """Searched items as rows of term weights."""

    def __init__(self, held: list[list[int]], weights: np.ndarray):
        values = np.zeros((len(held), len(weights)))
        for row, which in zip(values, held):
            row[which] = weights[which]
        self.weights = weights
        self.order = _leading_first(values, np.ones(len(weights)))
        self.levels = []
        for level in _tree(values[self.order], np.maximum):
            columns = [np.flatnonzero(row) for row in level]
            self.levels.append([(c, row[c]) for c, row in zip(columns, level)])

    def matches(self, docs: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For items, the rows of ``docs`` that score above 0 and at least the item's ``least``, with scores."""
        docs, weakest = _tree(docs, np.maximum), _tree(least[self.order], np.minimum)
        item_level, doc_level = len(self.levels) - 1, len(docs) - 1
        open_ = [(0, np.zeros(1, np.int64))]
        while open_:
            left = []
            for item, groups in open_:
                columns, weights = self.levels[item_level][item]
                bounds = docs[doc_level][np.ix_(groups, columns)] @ weights
                reach = (bounds > 0) & (bounds >= weakest[item_level][item])
                if not reach.any():
                    continue
                if item_level == doc_level == 0:
                    yield self.order[item], groups[reach], bounds[reach]
                    continue
                groups = _members(groups[reach], len(docs[doc_level - 1])) if doc_level else groups[reach]
                items = _members(np.array([item]), len(self.levels[item_level - 1])) if item_level else [item]
                left += [(k, groups) for k in items]
            item_level, doc_level, open_ = max(0, item_level - 1), max(0, doc_level - 1), left


def _search(
    batches: Iterator[pa.RecordBatch], items: Items, least: np.ndarray, total_docs: int, total_terms: int, k: int, cells: int
) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of the partition for each item, but none that scores below ``least``."""
    least = least.copy()
    best = [np.empty(0, np.int64)] * 3  # item, score, doc
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ids = batch.column("doc").to_numpy()
        norms = 20 * (50 + 50 * sizes * total_docs // total_terms)
        held = np.asarray(batch.column("terms").value_lengths())
        rows = np.repeat(np.arange(len(sizes)), held)
        which, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        values = 1_000_000_000 * counts // (1000 * counts + norms[rows])
        step = max(1, cells // len(items.weights))
        for start in range(0, len(sizes), step):
            part = slice(*np.searchsorted(rows, [start, start + step]))
            docs = np.zeros((min(step, len(sizes) - start), len(items.weights)))
            docs[rows[part] - start, which[part]] = values[part]
            order = _leading_first(docs, items.weights)
            found = [(np.full(len(d), i), s.astype(np.int64), ids[start + order[d]]) for i, d, s in items.matches(docs[order], least)]
            if not found:
                continue
            best = [np.concatenate(c) for c in zip(best, *found)]
            sort = np.lexsort((best[2], -best[1], best[0]))
            best = [c[sort] for c in best]
            rank = np.arange(len(sort)) - np.searchsorted(best[0], best[0])
            last = rank == k - 1
            least[best[0][last]] = np.maximum(least[best[0][last]], best[1][last])
            best = [c[rank < k] for c in best]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["item", "score", "doc"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Search for items held on the driver, which a block bounds."""
    spark = docs.sparkSession
    held = items.column("terms").to_pylist()
    numbers = {t: n for n, t in enumerate(sorted(set(chain.from_iterable(held))))}
    counts = docs.mapInArrow(partial(_term_counts, numbers=numbers), "doc long, size long, terms array<int>, counts array<int>")
    counts = stored(counts, "term-counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    in_docs = np.zeros(len(numbers), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        in_docs[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in in_docs.tolist()], float)
    tree = Items([[numbers[t] for t in row] for row in held], weights)

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        step = partial(_search, items=tree, least=least, total_docs=n_docs, total_terms=n_terms, k=k, cells=CELLS)
        return _best(rows.mapInArrow(step, "item long, score long, doc long"), k)

    least = np.zeros(len(held))
    for r in search(counts.where(F.pmod(F.xxhash64("doc"), F.lit(FIRST)) == 0), least).where(F.col("rank") == k).collect():
        least[r["item"]] = r["score"]
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(held)), pa.int64()), "item_id": items.column("item_id")}))
    found = search(counts, least).join(F.broadcast(names), "item")
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), F.expr(f"nullif(doc, {NO_ID})").alias("doc_id"), "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best, from all documents.

    ``docs`` needs ``doc_id`` (integer) and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0; equal scores
    stand by doc_id. An item gets fewer rows where fewer documents share a term with it, and none if it
    has no terms. Null texts have no terms. Items that share an item_id, or have none, are one item with the
    terms of all. Documents that share a doc_id are each ranked; one without a doc_id comes first among equals.

    Items are searched in blocks of some hundreds; each block reads all documents once.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text").cast("string").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    rows = items.select("item_id", F.col("text").cast("string").alias("text"))
    rows = rows.mapInArrow(_item_terms, f"item_id {id_type}, term binary").distinct()
    rows = stored(rows.groupBy("item_id").agg(F.collect_list("term").alias("terms")), "items")
    n_items, n_terms = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(1, -(-n_items // BLOCK_ITEMS), -(-n_terms // BLOCK_TERMS))
    found = []
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            found.append(_search_block(docs, part, k))
    empty = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, empty)
