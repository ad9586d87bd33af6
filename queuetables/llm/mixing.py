"""Mixing sources to target shares by taking each document a whole number of times.

Every document of a source starts with the same, fractional number of copies. Documents are
then paired: words move at random from one to the other, as likely to help either, until
the copies of one of the two reach the next whole number (pivotal sampling, a dependent
rounding). So a document due 1.05 copies is taken once or twice, never left out. The sum of
words never changes. Small groups do this at once, and what is left of each
group, one document, enters the next round, as in a reduction tree.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuetables.llm.common import stored

MOST_COPIES = 3
GROUP = 64  # documents that one round pairs with each other, on average
_ITEM = "struct<smaller: bigint, tie: bigint, doc_id: bigint, copies: double>"


def word_count(text: Column) -> Column:
    """Number of runs of other characters than ASCII white space; 0 for null."""
    # each run becomes one character, together with the white space before it
    runs = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(F.rtrim(runs, F.lit(" \t\n\v\f\r"))), F.lit(0))


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.transform(F.array(value), body)[0]


def _whole(copies: Column) -> Column:
    return F.abs(copies - F.round(copies)) < 1e-9


def _pair(state: Column, x: Column, seed: int) -> Column:
    """Settle at least one of the open document and ``x``; the other stays open.

    ``smaller`` holds minus the size, so that documents sort from the longest to the
    shortest and the words left over end up with a short one.
    """

    def moved(state: Column) -> Column:
        a = state["open"]
        a_size, b_size = -a["smaller"], -x["smaller"]
        up = F.least((F.ceil(a["copies"]) - a["copies"]) * a_size, (x["copies"] - F.floor(x["copies"])) * b_size)
        down = F.least((a["copies"] - F.floor(a["copies"])) * a_size, (F.ceil(x["copies"]) - x["copies"]) * b_size)
        chance = F.pmod(F.xxhash64(F.lit(seed), a["doc_id"], x["doc_id"]), F.lit(2**40)) / float(2**40)

        def settled(words: Column) -> Column:
            both = F.array(
                a.withField("copies", a["copies"] + words / a_size), x.withField("copies", x["copies"] - words / b_size)
            )

            def parted(both: Column) -> Column:
                done = F.filter(both, lambda d: _whole(d["copies"]))
                left = F.filter(both, lambda d: ~_whole(d["copies"]))
                return F.struct(F.get(left, F.lit(0)).alias("open"), F.concat(state["done"], done).alias("done"))

            return _let(both, parted)

        return _let(F.when(chance * (up + down) < down, up).otherwise(-down), settled)

    alone = F.struct(x.alias("open"), state["done"].alias("done"))
    sure = F.struct(state["open"].alias("open"), F.concat(state["done"], F.array(x)).alias("done"))
    return F.when(_whole(x["copies"]), sure).when(state["open"].isNull(), alone).otherwise(_let(state, moved))


def _round(open_docs: DataFrame, seed: int) -> DataFrame:
    """Pair the documents of each group; ``open`` marks the one that is still fractional."""
    zero = F.expr(f"named_struct('open', cast(null as {_ITEM}), 'done', cast(array() as array<{_ITEM}>))")
    item = F.struct(
        (-F.col("size")).alias("smaller"), F.xxhash64(F.lit(seed), "doc_id").alias("tie"), "doc_id", F.col("copies").cast("double").alias("copies")
    )
    grouped = open_docs.groupBy("source_no", "part").agg(F.array_sort(F.collect_list(item)).alias("docs"))
    state = F.aggregate("docs", zero, lambda state, x: _pair(state, x, seed))
    grouped = grouped.select("source_no", state.alias("state"))
    rest = F.when(F.col("state.open").isNotNull(), F.array("state.open")).otherwise(F.expr(f"cast(array() as array<{_ITEM}>)"))
    rows = grouped.select("source_no", F.explode(F.concat("state.done", rest)).alias("d"))
    return rows.select(
        "source_no", "d.doc_id", (-F.col("d.smaller")).alias("size"), F.col("d.copies").alias("copies"), (~_whole(F.col("d.copies"))).alias("open")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source shall give: ``source_no``, ``source``, ``n``, ``source_size``, ``target``.

    Sources in code point order, null last, weigh 1, 2, 3 and again 1, 2, 3. Together they give
    as many words as there are; none gives over three times its own, and what it can't give the
    others share by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    by_name, by_room = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("room", "source_no")
    per_source = per_source.withColumn("source_no", F.row_number().over(by_name) - 1)
    per_source = per_source.withColumn("weight", F.col("source_no") % 3 + 1).withColumn("most", F.col("source_size") * MOST_COPIES)
    per_source = per_source.withColumn("room", F.col("most") / F.col("weight"))
    # with all sources of less room full, what a weight of one is worth to the others
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    per_source = stored(per_source.withColumn("worth", left / F.sum("weight").over(after)), "sources")
    worth = per_source.where("worth <= room").orderBy("room", "source_no").select("worth").first()
    worth = worth[0] if worth else float("inf")
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(worth)))
    return per_source.select("source_no", "source", "n", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How many copies of each document a mix takes so that sources reach their targets.

    ``docs`` needs ``doc_id`` (integer), ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of
    its source), ``copies`` (0 to 3) and ``taken`` (words, repeats counted). The same rows give the
    same mix, however they are spread.

    Null, empty and blank texts have size 0 and are not taken. A null source is a source. Rows that repeat
    a doc_id are taken independently. A source's taken words differ from its target by less than one
    document, usually a short one.
    """
    text = F.col("text").cast("string")
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_count(text).cast("long").alias("size"), F.col("source").cast("string").alias("source"))
    sized = stored(sized, "sizes")
    sources = stored(source_targets(sized), "targets")
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "source_no", "doc_id", "size", "n", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("copies")
    )
    most = sources.agg(F.max("n")).first()[0] or 0
    done, level = [], 0
    while most:
        parts = F.ceil(F.col("n") / GROUP ** (level + 1))
        rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit(seed + level), "doc_id"), parts))
        rows = stored(_round(rows, seed + level), "mixed")
        done.append(rows.where("not open").drop("open"))
        rows = rows.where("open").drop("open").join(sources.select("source_no", "n"), "source_no")
        if most <= GROUP**level:
            break
        level += 1
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**40)) / float(2**40)
    last = F.floor(F.col("copies")) + (chance < F.col("copies") - F.floor("copies")).cast("int")
    done.append(rows.select("source_no", "doc_id", "size", last.cast("double").alias("copies")))
    settled = functools.reduce(DataFrame.union, done)
    return settled.join(sources, "source_no").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.round("copies").cast("int").alias("copies"),
        (F.round("copies") * F.col("size")).cast("long").alias("taken"),
    )
