"""The landed tables, the schema registry and the queue settings.

A consumer lands one row per delivery in ``deliveries``; ``queue_settings`` says how
each queue is read and decoded, and ``avro_schemas`` holds the registered Avro
schemas. All times are UTC, so :func:`use_utc` pins the session time zone before any
job truncates a time to a day or an hour.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings and schema tables are configuration, not data: they are read on the driver.
# This bound makes sure a mistaken path never pulls a data table through it.
MAX_CONFIG_ROWS = 10_000

def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; days and hours in every job are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under the folder ``root``."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def deliveries(spark: SparkSession, root: str, queue: str | None = None) -> DataFrame:
    """Landed deliveries, optionally of one queue (the filter reaches the Parquet scan)."""
    df = table(spark, root, "deliveries")
    return df if queue is None else df.where(F.col("queue") == queue)


# Landing files per micro-batch when a stream catches up on a backlog; bounds the
# size of each micro-batch (and of what foreachBatch sinks cache) on large backfills.
FILES_PER_BATCH = 1000


def deliveries_stream(
    spark: SparkSession, root: str, queue: str | None = None, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Landed deliveries read as a stream of files from the folder ``root``.

    ``root`` holds ``deliveries.parquet`` as a folder of part files, or files named
    ``deliveries*.parquet``, or is itself a landing folder of the queue source. New files there
    become new micro-batches of at most ``files_per_batch`` files; the schema is taken
    from the files already there.
    """
    use_utc(spark)
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(os.path.join(root, "deliveries.parquet"))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    options = {"pathGlobFilter": "deliveries*.parquet"}
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        root, options = path.toString(), {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}
    elif not fs.globStatus(hadoop.Path(os.path.join(root, "deliveries*.parquet"))):
        options = {"pathGlobFilter": "part-*.parquet", "recursiveFileLookup": "true"}
    schema = spark.read.options(**options).parquet(root).schema
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(root)
    return df if queue is None else df.where(F.col("queue") == queue)


def collect_config(df: DataFrame, what: str) -> list:
    """Collect a configuration table to the driver after checking it is small."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows


@dataclass(frozen=True)
class Subject:
    """The registered schemas of one subject: the reader and every tagged writer."""

    name: str
    reader: str
    writers: dict = field(default_factory=dict)

    @property
    def untagged(self) -> str:
        return self.writers.get(None, self.reader)


# Configuration rows read on the driver, keyed by table path and modification time, so a
# job that looks up settings several times reads them once and a changed table is re-read.
_CONFIG_CACHE: dict[tuple, list] = {}


def _modified(spark: SparkSession, path: str) -> int | None:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def _cached_config(spark: SparkSession, root: str, name: str, read) -> list:
    path = os.path.join(root, f"{name}.parquet")
    key = (spark.sparkContext.applicationId, path, _modified(spark, path))
    if key not in _CONFIG_CACHE:
        _CONFIG_CACHE[key] = read()
    return _CONFIG_CACHE[key]


def schema_rows(spark: SparkSession, root: str) -> list:
    """All distinct rows of ``avro_schemas`` (repeated rows are copies)."""

    def read():
        cols = ("subject", "version_tag", "schema_json", "is_reader")
        return collect_config(table(spark, root, "avro_schemas").select(*cols).distinct(), "avro_schemas")

    return _cached_config(spark, root, "avro_schemas", read)


def subjects_from_rows(rows: list) -> dict[str, Subject]:
    """Group schema rows by subject; a subject must have exactly one reader."""
    by_subject: dict[str, dict] = {}
    for r in rows:
        entry = by_subject.setdefault(r["subject"], {"readers": set(), "writers": {}})
        if r["is_reader"]:
            entry["readers"].add((r["version_tag"], r["schema_json"]))
        entry["writers"][r["version_tag"]] = r["schema_json"]
    out = {}
    for name, entry in by_subject.items():
        if len(entry["readers"]) != 1:
            continue
        out[name] = Subject(name, next(iter(entry["readers"]))[1], entry["writers"])
    return out


def subject(spark: SparkSession, root: str, name: str) -> Subject:
    """The schemas of one subject from ``avro_schemas``."""
    subjects = subjects_from_rows(schema_rows(spark, root))
    if name not in subjects:
        raise KeyError(f"subject {name} has no single reader schema in avro_schemas")
    return subjects[name]


def queue_settings(spark: SparkSession, root: str) -> list:
    """Rows of ``queue_settings``, one per configured queue."""
    return _cached_config(
        spark, root, "queue_settings", lambda: collect_config(table(spark, root, "queue_settings"), "queue_settings")
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job's outputs and stream checkpoints.

    It lies under the shared folder the cluster names in ``spark.checkpoint.dir``. Only
    a local session without that setting gets a new temporary folder, which is then
    recorded as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stream checkpoints and outputs")
        root = tempfile.mkdtemp(prefix="queuetables-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "queuetables", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared ``spark.checkpoint.dir`` and read it back.

    Later stages then start from files that outlive any executor, and see column sizes.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably under ``spark.checkpoint.dir``, cutting its lineage."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
        else:
            work_dir(spark, "checkpoint")
    return df.checkpoint(eager=True)
