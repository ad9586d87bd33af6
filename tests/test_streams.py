"""Stream jobs: results equal batch computations however the input is split, and resume."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from queuetables.streaming.runner import run_available
from table_checks import data_dir
from queuetables.plans.decoding import decoder_for, settings_by_queue
from queuetables.sources import tables as S
from queuetables.operators import decode as D
from queuetables.plans.ingest import replay_quarantined
from queuetables.streaming.ingest import IngestPaths, ingest, quarantine_rows, read_metrics, read_quarantine

SF = "sf0.01"


def split_landing(src: str, dest: str, cuts: list[str], copy_config: bool = True) -> list[str]:
    """Plan landing files of deliveries split at receipt times; copy the config tables."""
    t = pq.read_table(os.path.join(src, "deliveries.parquet")).to_pandas()
    bounds = [None, *[dt.datetime.fromisoformat(c).replace(tzinfo=dt.timezone.utc) for c in cuts], None]
    os.makedirs(dest, exist_ok=True)
    paths = [os.path.join(dest, f"deliveries-{i:03d}.parquet") for i in range(len(bounds) - 1)]
    if copy_config:
        for name in ("queue_settings", "avro_schemas"):
            pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(dest, f"{name}.parquet"))
    return paths, t, bounds


def land(t, bounds, paths, i):
    part = t
    if bounds[i] is not None:
        part = part[part.received_at >= bounds[i]]
    if bounds[i + 1] is not None:
        part = part[part.received_at < bounds[i + 1]]
    pq.write_table(pa.Table.from_pandas(part, preserve_index=False), paths[i])


def test_ingest_resumes_and_splits_every_row(spark, scratch):
    landing = os.path.join(scratch, "landing")
    paths, t, bounds = split_landing(data_dir(SF), landing, ["2026-03-10", "2026-03-20"])
    land(t, bounds, paths, 0)
    land(t, bounds, paths, 1)
    queue = "telemetry.readings"
    decode = decoder_for(settings_by_queue(spark, landing)[queue], S.subjects_from_rows(S.schema_rows(spark, landing)))
    out = IngestPaths(os.path.join(scratch, "out"))
    cols = ["channel_id", "delivery_tag", "received_at", "value.*"]
    first = ingest(S.deliveries_stream(spark, landing, queue, files_per_batch=1), decode, cols, out).count()
    land(t, bounds, paths, 2)
    table = ingest(S.deliveries_stream(spark, landing, queue, files_per_batch=1), decode, cols, out)
    expected = decode(S.deliveries(spark, data_dir(SF), queue))
    assert table.count() == expected.where("error_code IS NULL").count() > first
    metrics = read_metrics(spark, out).collect()
    assert len({m["epoch"] for m in metrics}) == 3
    assert sum(m["rows"] for m in metrics) == expected.count()
    assert sum(m["records"] + m["failures"] for m in metrics) == expected.count()


def test_replay_moves_rows_that_now_decode_exactly_once(spark, scratch):
    root = data_dir(SF)
    queue = "telemetry.readings"
    subj = S.subject(spark, root, "Reading")
    writers = {int(t): js for t, js in subj.writers.items() if t is not None}
    paths = IngestPaths(os.path.join(scratch, "out"))
    cols = ["channel_id", "delivery_tag", "received_at", "value.*"]
    decode_now = decoder_for(settings_by_queue(spark, root)[queue], S.subjects_from_rows(S.schema_rows(spark, root)))
    before = ingest(S.deliveries_stream(spark, root, queue), decode_now, cols, paths).count()
    q_schema = quarantine_rows(decode_now(spark.createDataFrame([], S.deliveries(spark, root).schema))).schema
    quarantined = read_quarantine(spark, paths, q_schema).count()

    # A newly registered writer for tag 4 (here the reader schema itself).
    def decode_later(df):
        return D.decode_versioned_avro(df, {**writers, 4: subj.reader}, subj.reader)

    out = replay_quarantined(spark, paths, decode_later, cols, q_schema).collect()
    recovered = sum(1 for r in out if r["outcome"] == "recovered")
    assert len(out) == quarantined and recovered > 0
    assert read_quarantine(spark, paths, q_schema).count() == quarantined - recovered
    after = ingest(S.deliveries_stream(spark, root, queue), decode_now, cols, paths).count()
    assert after == before + recovered
    again = replay_quarantined(spark, paths, decode_later, cols, q_schema).collect()
    assert not [r for r in again if r["outcome"] == "recovered"]
    assert ingest(S.deliveries_stream(spark, root, queue), decode_now, cols, paths).count() == after


def test_streams_read_folders_of_part_files(spark, scratch):
    whole = S.deliveries(spark, data_dir(SF), "telemetry.readings")
    landed = os.path.join(scratch, "landed")  # laid out as the queue source lands files
    whole.repartition(3).write.parquet(os.path.join(scratch, "table", "deliveries.parquet"))
    whole.repartition(3).write.parquet(os.path.join(landed, "telemetry.readings", "batch-1", "slot-0"))
    for root in (os.path.join(scratch, "table"), landed):
        stream = S.deliveries_stream(spark, root).writeStream.format("memory").queryName("read_folder").outputMode("append")
        run_available(stream, tempfile.mkdtemp(prefix="qt-test-"))
        assert spark.table("read_folder").count() == whole.count()
