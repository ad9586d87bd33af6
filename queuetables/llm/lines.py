"""Removing lines that many documents repeat, as menus, licences and footers.

Known lines are kept as 128-bit hashes in sorted runs. Documents come in batches. Each
batch is merged with the runs: lines that no run holds become a run of their own, lines that
one holds are counted as repeats. Every so often the runs of a level are merged into one of the
next level, so that a batch meets few runs however many came before it. Runs are bucketed by
the hash, so they are never shuffled to be compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.llm.common import byte_values, small_batches, stored
from queuetables.sources.tables import work_dir

RUNS_PER_LEVEL = 3
FREQUENT = 1_000  # a line is frequent from one in so many of all lines on; so there are at most as many
NO_ID = -(2**63)  # stands for a null doc_id


def line_hashes(text: bytes | None, least_chars: int) -> list[bytes | None]:
    """For each line the hash of its key, or None where the key is shorter than ``least_chars``.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    keys = [line.strip().lower() for line in (text or b"").split(b"\n")]
    long_enough = lambda k: len(k) >= least_chars and (k.isascii() or len(k.decode(errors="replace")) >= least_chars)
    return [xxhash.xxh3_128_digest(k) if long_enough(k) else None for k in keys]


def _long_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [set(line_hashes(t, least_chars)) - {None} for t in byte_values(batch.column("text"))]
        rows = pa.array([k for k, lines in enumerate(found) for _ in lines], pa.int32())
        lines = pa.array([line for lines in found for line in lines], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("batch").take(rows), batch.column("doc").take(rows), lines], names=["batch", "doc", "line"]
        )


class LineRuns:
    """The lines of all batches added so far, each in one run: ``line``, ``doc`` (the largest that
    holds it in its first batch) and ``docs`` (how many hold it there)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []
        self.tables: list[str] = []

    def _written(self, rows: DataFrame, *parts: str) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self.buckets, "line").sortBy("line").option("path", work_dir(self.spark, "line-run"))
        (writer.partitionBy(*parts) if parts else writer).saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _compact(self, level: int) -> None:
        """Merge a full level's runs into one of the next."""
        if len(self.levels[level]) < RUNS_PER_LEVEL:
            return
        if level + 1 == len(self.levels):
            self.levels.append([])
        self._compact(level + 1)
        merged = reduce(DataFrame.union, self.levels[level]).repartition(self.buckets, "line")
        self.levels[level + 1].append(self._written(merged))
        self.levels[level] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch, one row for each ``line`` of a ``doc``."""
        self._compact(0)
        found = lines.groupBy("line").agg(F.max("doc").alias("doc"), F.count("*").alias("docs"))
        known = F.lit(False)
        for n, run in enumerate(self.runs()):
            found = found.join(run.select("line", F.lit(True).alias(f"run{n}")), "line", "left")
            known = known | F.col(f"run{n}").isNotNull()
        merged = self._written(found.select("line", "doc", "docs", known.alias("known")), "known")
        self.levels[0].append(merged.where("not known").drop("known"))
        self.repeats.append(merged.where("known").select("line", "docs"))

    def common(self, least_docs: int) -> DataFrame:
        """Lines of at least ``least_docs`` documents: ``line``, ``keeper`` (the ``doc`` of its run) and ``docs`` in all."""
        again = reduce(DataFrame.union, self.repeats).groupBy("line").agg(F.sum("docs").alias("again"))
        docs = F.col("docs") + F.coalesce("again", F.lit(0))
        found = [run.join(again, "line", "left").select("line", F.col("doc").alias("keeper"), docs.alias("docs")) for run in self.runs()]
        return stored(reduce(DataFrame.union, found).where(F.col("docs") >= least_docs), "common-lines")

    def close(self) -> None:
        """Forget the tables' names; their files stay."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")


def _repeated(lines: DataFrame, common: DataFrame) -> DataFrame:
    """``doc`` and ``repeated``, the lines that each document loses.

    Frequent lines, which are few by definition, go to all tasks; so none gets most rows of one line.
    """
    frequent = F.col("docs") >= lines.count() / FREQUENT
    few, others = F.broadcast(common.where(frequent)), common.where(~frequent)
    found = [lines.join(few, "line"), lines.join(few, "line", "left_anti").join(others, "line")]
    found = [f.where("doc <> keeper").select("doc", "line") for f in found]
    return stored(found[0].union(found[1]).groupBy("doc").agg(F.collect_list("line").alias("repeated")), "repeated-lines")


def _without(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, repeated in zip(byte_values(batch.column("text")), batch.column("repeated").to_pylist()):
            lines = (text or b"").split(b"\n")
            kept = lines
            if repeated:
                repeated = set(repeated)
                kept = [line for line, h in zip(lines, line_hashes(text, least_chars)) if h not in repeated]
            texts.append(b"\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
            names=["doc_id", "text", "n_lines", "n_dropped"],
        )


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 6) -> DataFrame:
    """Texts without the lines that at least ``least_docs`` documents hold, except in the last of these.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are left out. Lines are equal if they
    differ only in white space at the ends and the case of A-Z; those of fewer than ``least_chars``
    characters always stay. Returns one row per row: ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped``.

    Documents are added to the known lines in ``batches`` of about equal size, the largest ids first, so
    the first one to hold a line keeps it. A null or empty text is one empty line, and its result is empty.
    Every row counts as a document; rows that share the largest doc_id all keep the line. Rows without a
    doc_id share one that is smaller than all others.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    doc = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")
    bounds = rows.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    number = reduce(lambda n, b: n + (doc <= F.lit(b)).cast("int"), bounds, F.lit(0)).alias("batch")
    hashes = rows.select(number, doc, "text").mapInArrow(partial(_long_lines, least_chars=least_chars), "batch int, doc long, line binary")
    path = work_dir(spark, "lines")
    hashes.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc long, line binary, batch int").parquet(path)
    known = LineRuns(spark)
    for k in range(len(bounds) + 1):
        known.add(lines.where(F.col("batch") == k))
    repeated = _repeated(lines, known.common(least_docs))
    known.close()
    rows = rows.join(repeated, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("doc"), "left").select("doc_id", "text", "repeated")
    return rows.mapInArrow(partial(_without, least_chars=least_chars), "doc_id long, text string, n_lines long, n_dropped long")
