"""Order-dependent operators against brute force on rows built here, one key very hot."""

import random

from pyspark.sql import functions as F
from queuetables.operators.sequence import nearest_rank_percentiles, trailing_mean, with_previous


def test_with_previous_matches_plain_lag(spark):
    rng = random.Random(5)
    rows = []
    for key, n in (("hot", 3000), ("a", 7), ("b", 1)):
        for t in rng.sample(range(100_000), n):
            rows.append((key, t, rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "k string, t long, v long")
    out = with_previous(df, ["k"], "t", F.floor(F.col("t") / 5000), ["v", "t"]).collect()
    expected = {}
    for key in ("hot", "a", "b"):
        seq = sorted((t, v) for k, t, v in rows if k == key)
        prev = (None, None)
        for t, v in seq:
            expected[(key, t)] = prev
            prev = (t, v)
    assert len(out) == len(rows)
    for r in out:
        assert (r["prev_t"], r["prev_v"]) == expected[(r["k"], r["t"])]


def test_nearest_rank_percentiles_match_brute_force(spark):
    rng = random.Random(11)
    rows = [("hot", rng.gauss(0, 1)) for _ in range(4000)] + [("one", 3.0)] + [("few", float(i)) for i in (5, 1, 4, 2, 3)]
    rows += [("dup", 1.0)] * 10
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, "g", "x", [50, 95, 99]).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(x for k, x in rows if k == g)
        n = len(vals)
        for p in (50, 95, 99):
            assert got[g][f"p{p}"] == vals[-(-p * n // 100) - 1]
        assert got[g]["n"] == n and got[g]["max"] == max(vals)


def brute_batches(rows, max_n, max_wait):
    """The size-or-age rule, written the slow obvious way, per key."""
    out = []
    for key in sorted({r[0] for r in rows}):
        seq = sorted((r[1], r[2]) for r in rows if r[0] == key)
        batch_no, members, deadline = 0, [], seq[0][1] + max_wait
        for tag, t in seq:
            members.append(tag)
            closed = "size" if len(members) >= max_n else ("age" if t > deadline else None)
            if closed:
                out.append((key, batch_no, len(members), members[0], tag, closed))
                batch_no, members, deadline = batch_no + 1, [], t + max_wait
        if members:
            out.append((key, batch_no, len(members), members[0], members[-1], "open"))
    return sorted(out)


def test_trailing_mean_matches_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for key, n in (("hot", 2000), ("sparse", 9), ("one", 1)):
        ts = sorted(rng.sample(range(200_000), n))
        for i, t in enumerate(ts):
            v = None if rng.random() < 0.1 else float(rng.randint(0, 100))
            rows.append((key, t, i, v))
    df = spark.createDataFrame(rows, "k string, t long, i long, v double")
    got = {(r["k"], r["i"]): r["m"] for r in trailing_mean(df, ["k"], ["t", "i"], F.floor(F.col("t") / 7000), F.col("v"), 4, "m").collect()}
    assert len(got) == len(rows)
    for key in ("hot", "sparse", "one"):
        seq = sorted((t, i, v) for k, t, i, v in rows if k == key)
        for pos, (t, i, v) in enumerate(seq):
            window = [x[2] for x in seq[max(0, pos - 4): pos + 1] if x[2] is not None]
            want = sum(window) / len(window) if window else None
            assert (got[(key, i)] is None and want is None) or abs(got[(key, i)] - want) < 1e-9
