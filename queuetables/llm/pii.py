"""Personal data in texts, found by labelers that vote and a classifier that learns from the votes.

Patterns propose spans. Three labelers then vote on each span for itself: a strict pattern, a
gazetteer of known prefixes and endings, and the words before it. Expectation-maximisation over
the counts of vote combinations estimates how reliable each labeler is, and with that, how
likely each combination is personal data. A logistic classifier fitted to these likelihoods
decides. Valid e-mail and IP addresses, card and phone numbers always count; numbers that fail their
check never do, whatever stands around them.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuetables.llm.common import stored

# In order of precedence at equal starts. The patterns never go back over text they have passed,
# so that long runs of digits or letters take linear time; \G lets an address begin where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
}
KINDS = list(PATTERNS)
# A text without this can't hold the kind, and is not searched for it.
NEEDS = {"email": "@", "phone": "+"}
# Gazetteers: top-level domains, private address blocks, first digits of card issuers,
# country calling codes, and prefixes of access keys.
KNOWN = {
    "email": r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!10\.|127\.|0\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(1|33|34|39|41|43|44|49)[^0-9]",
    "secret": r"^(AKIA|ASIA|ghp_|gho_|xox[abp]-|sk[-_])",
}
# Words that announce the kind, at the end of the text before it.
CUES = {
    "email": r"(?i)(e-?mail|contact|write to)\W*$",
    "ip": r"(?i)(ip|host|address|from)\W*$",
    "card": r"(?i)(card|visa|mastercard|amex|payment)\W*$",
    "phone": r"(?i)(phone|tel|mobile|call|fax)\W*$",
    "secret": r"(?i)(password|passwd|pwd|secret|token|key)\W*$",
}
# Access keys that are known by their form alone, and hexadecimal strings.
KEY = r"^(A[KS]IA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{20,}|xox[abp]-[0-9A-Za-z-]{12,}|sk[-_][0-9A-Za-z_-]{16,}|[0-9a-f]{16,64})$"
_MATCH = "struct<gap: string, value: string, base: boolean, votes: int>"
_SPAN = "struct<start: int, order: int, end: int, base: boolean, votes: int>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figures = F.reverse(F.filter(F.split(digits, ""), lambda d: d != "")).cast("array<int>")
    doubled = F.transform(figures, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(kind == "email")


def _votes(kind: str, value: Column, before: Column) -> Column:
    """The three votes as one number: 3 values each, 0 no, 1 yes, 2 none."""
    strict = _valid(kind, value) if kind != "secret" else value.rlike(KEY)
    known = value.rlike(KNOWN[kind])
    if kind == "secret":  # an unknown prefix says nothing
        known = F.when(known, 1).otherwise(2)
    cue = F.when(F.right(before, F.lit(24)).rlike(CUES[kind]), 1).otherwise(2)
    return strict.cast("int") + 3 * known.cast("int") + 9 * cue


def _matches(kind: str, text: Column) -> Column:
    """Matches of one kind with the text before each, and the votes on them; last the text after all, without a value.

    Empty if the text has no match.
    """
    none = F.expr(f"cast(array() as array<{_MATCH}>)")

    def judged(pair: Column) -> Column:
        gap, value = pair["gap"], pair["value"]
        return F.struct(gap.alias("gap"), value.alias("value"), _valid(kind, value).alias("base"), _votes(kind, value, gap).alias("votes"))

    def split(matches: Column) -> Column:
        return F.transform(F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), matches.alias("value")), judged)

    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    found = F.transform(F.array(matches), lambda m: F.when(F.size(m) > 0, split(m)).otherwise(none))[0]
    may = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]")
    return F.when(may, found).otherwise(none)


def _placed(kind: str, matches: Column) -> Column:
    """Spans of the matches, with their places in code points.

    An array can only grow by being copied. So the spans of short blocks of matches are placed from 0
    first, and then moved as a block, which keeps the time for very many matches in bounds.
    """
    spans = lambda depth: F.expr(f"cast(array() as {'array<' * depth}{_SPAN}{'>' * depth})")
    state = lambda at, found: F.struct(at.alias("at"), found.alias("spans"))

    def add(s: Column, match: Column) -> Column:
        start = s["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["value"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), match["base"].alias("base"), match["votes"].alias("votes")
        )
        return state(end, F.when(match["value"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(span))))

    def move(s: Column, block: Column) -> Column:
        moved = lambda x: F.struct(
            (x["start"] + s["at"]).alias("start"), x["order"].alias("order"), (x["end"] + s["at"]).alias("end"), x["base"].alias("base"), x["votes"].alias("votes")
        )
        return state(s["at"] + block["at"], F.concat(s["spans"], F.array(F.transform(block["spans"], moved))))

    def in_blocks(m: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(m))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(m), size), lambda k: F.slice(m, k, size))
        blocks = F.transform(blocks, lambda block: F.aggregate(block, state(F.lit(0), spans(1)), add))
        return F.flatten(F.aggregate(blocks, state(F.lit(0), spans(2)), move, lambda s: s["spans"]))

    return F.transform(F.array(matches), lambda m: F.when(F.size(m) > 0, in_blocks(m)).otherwise(spans(1)))[0]


def proposed_spans(text: Column) -> Column:
    """All spans that may be personal data, by start, then kind."""
    return F.array_sort(F.concat(*(_placed(kind, _matches(kind, text)) for kind in KINDS)))


def _votes_of(code: int) -> list[int]:
    return [code % 3, code // 3 % 3, code // 9]


def learn_spans(counts: dict[tuple[int, int], int], rounds: int = 50) -> set[tuple[int, int]]:
    """The (kind, votes) combinations to accept, from how often each occurs."""
    # Expectation-maximisation: chance of personal data by kind, and of each vote by labeler, kind and truth
    likely = {k: min(0.95, max(0.05, (1 + _votes_of(k[1]).count(1)) / (2 + 3 - _votes_of(k[1]).count(2)))) for k in counts}
    for _ in range(rounds):
        mass = defaultdict(lambda: 1.0)  # one of each beforehand, so that nothing is impossible
        for (kind, code), n in counts.items():
            for truth, p in ((1, likely[kind, code]), (0, 1 - likely[kind, code])):
                mass[kind, truth] += n * p
                for labeler, vote in enumerate(_votes_of(code)):
                    mass[kind, truth, labeler, vote] += n * p
        for kind, code in counts:
            odds = math.log(mass[kind, 1]) - math.log(mass[kind, 0])
            for labeler, vote in enumerate(_votes_of(code)):
                odds += math.log(mass[kind, 1, labeler, vote] / (mass[kind, 1] + 2))
                odds -= math.log(mass[kind, 0, labeler, vote] / (mass[kind, 0] + 2))
            likely[kind, code] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    # the classifier: a weight for each vote and one for each kind, shared by all spans
    features = {k: [("kind", k[0]), *enumerate(_votes_of(k[1]))] for k in counts}
    weights: dict = defaultdict(float)
    total = sum(counts.values())
    for _ in range(2000):
        slope: dict = defaultdict(float)
        for k, n in counts.items():
            p = 1 / (1 + math.exp(-sum(weights[f] for f in features[k])))
            for f in features[k]:
                slope[f] += n / total * (likely[k] - p)
        for f, g in slope.items():
            weights[f] += 2 * g
    failed = lambda kind, votes: votes[0] == 0 and KINDS[kind] != "secret"
    likely_data = {k for k in counts if sum(weights[f] for f in features[k]) > 0}
    return {k for k in likely_data if _votes_of(k[1]).count(1) > 1 and not failed(k[0], _votes_of(k[1]))}


def _counts(kind: int | Column, span: Column, accepted: set[tuple[int, int]]) -> Column:
    """Whether a span or match counts in any case, or has votes that the classifier accepts."""
    codes = F.array(*(F.lit(k * 27 + votes) for k, votes in sorted(accepted))).cast("array<int>")
    return span["base"] | F.array_contains(codes, kind * 27 + span["votes"])


def count_votes(votes: DataFrame) -> dict[tuple[int, int], int]:
    """How often each kind (``order``) got each combination of ``votes``; at most 27 combinations a kind."""
    return {(r["order"], r["votes"]): r["count"] for r in votes.groupBy("order", "votes").count().collect()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, base) of the personal data in each row's text.

    Places count code points, ends are exclusive. ``base`` marks spans that are valid by their
    form alone. Other columns than ``doc_id`` and ``text`` are ignored. Null and empty texts have no
    spans. Spans of different kinds may overlap.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    proposed = stored(docs.select("doc_id", proposed_spans(text).alias("spans")), "proposed-spans")
    learnt = learn_spans(count_votes(proposed.select(F.explode("spans").alias("s")).select("s.order", "s.votes")))
    accepted = F.filter("spans", lambda s: _counts(s["order"], s, learnt))
    names = F.array(*map(F.lit, KINDS))
    named = lambda s: F.struct(F.get(names, s["order"]).alias("kind"), s["start"], s["end"], s["base"])
    return proposed.select("doc_id", F.transform(accepted, named).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    One kind is replaced after the other, secrets right after e-mail addresses; where spans overlap, the
    earlier kind goes and what is left of the later one is judged anew. Texts without personal data, null and
    empty ones stay as they are, and so do all other columns.
    """
    votes = lambda kind: F.transform(_matches(kind, F.col("text").cast("string")), lambda m: F.struct(F.lit(KINDS.index(kind)).alias("order"), m["votes"].alias("votes"), m["value"].isNotNull().alias("found")))
    every = docs.select(F.explode(F.concat(*map(votes, KINDS))).alias("v")).where("v.found").select("v.order", "v.votes")
    learnt = learn_spans(count_votes(every))
    masked = docs.withColumn("text", F.col("text").cast("string"))
    for kind in sorted(KINDS, key=["email", "secret"].__contains__, reverse=True):

        def joined(matches: Column) -> Column:
            value = lambda m: F.when(m["value"].isNull(), "").when(_counts(KINDS.index(kind), m, learnt), f"<{kind.upper()}>").otherwise(m["value"])
            whole = F.array_join(F.transform(matches, lambda m: F.concat(m["gap"], value(m))), "")
            return F.when(F.size(matches) > 0, whole).otherwise(F.col("text"))

        masked = masked.withColumn("text", F.transform(F.array(_matches(kind, F.col("text"))), joined)[0])
    return masked
