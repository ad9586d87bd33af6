"""Placing rows on shards through a lookup table that shards fill in turns.

Every shard has its own order of preference over the slots of a table whose length is a
prime number. The shards take turns; each claims the first slot of its order that is still
free. All get the same number of slots, give or take one, and when a shard comes or goes
few slots of the others change hands. A row's key hashes to a slot, and the table, small
enough for every task to hold, names the shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime, and over a hundred times the shards that a table is meant for


def _preference(shard: str, slots: int) -> tuple[int, int]:
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of its shard. ``slots`` must be a prime of at least ``len(shards)``."""
    if not shards or len(set(shards)) != len(shards) or slots < len(shards):
        raise ValueError("shards must be named, all differently, and be no more than the slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    at, step = (list(x) for x in zip(*(_preference(s, slots) for s in shards)))
    table, free = [-1] * slots, slots
    while free:
        for k in range(len(shards)):
            while table[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            table[at[k]] = k
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` added, which replace columns of these names.

    A row stays where it is: no key is gathered, so a very frequent one costs nothing. Equal
    keys get equal shards; null keys share one.
    """
    names = F.array(*map(F.lit, shards))
    table = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",").cast("array<int>")
    table = rows.sparkSession.range(1).select(F.posexplode(table).alias("_slot", "_shard"))
    slot = F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0"))), F.lit(slots)).cast("int")
    placed = rows.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), F.col("slot") == F.col("_slot"))
    return placed.withColumn("shard", F.element_at(names, F.col("_shard") + 1)).drop("_slot", "_shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as one Parquet folder for each shard, in the order of a hash of their slots.

    A shard is spread over several tasks by slot, so that none has to hold all of it.
    """
    spread = placed.repartition("shard", F.pmod("slot", F.lit(16)))
    spread.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
