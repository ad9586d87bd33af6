"""State tables in buckets."""

import os

from pyspark.sql import functions as F

from queuetables.streaming.upsert import bucket_folders, merge_stream


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    reduce_batch = lambda batch: batch.groupBy("id").agg(F.max("n").alias("n"))
    merge = lambda old, new: old.union(new).groupBy("id").agg(F.max("n").alias("n"))

    def run(rows):
        spark.createDataFrame(rows, "id long, n long").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("id long, n long").parquet(landing)
        state = merge_stream(stream, "id", reduce_batch, merge, root, stream.schema, buckets=8)
        return dict(map(tuple, state.collect())), bucket_folders(spark, root)

    state, before = run([(k, k) for k in range(100)])
    assert state == {k: k for k in range(100)} and len(before) == 8
    state, after = run([(5, 50), (5, 7), (6, 1)])
    assert state == {k: k for k in range(100)} | {5: 50}
    moved = {b for b in after if after[b] != before[b]}
    assert 1 <= len(moved) <= 2
    assert run([(5, 1)])[0] == state
