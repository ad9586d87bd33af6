"""Which tokens of two tokenizers end together, and how often they do in a corpus.

A text is cut by a byte-level BPE tokenizer (A) and a SentencePiece BPE tokenizer (B). An A token and a
B token that end at the same byte are linked. Links are kept inverted: for each pair of token ids, a
compressed bitmap of the documents that link it, in planes, where plane p marks the documents
whose number of such links has bit p set. The planes' union, counted, is the number of documents, and
their weighted counts are the number of links. These counts then go back to the documents in the bitmaps.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuetables.llm.common import small_batches, sorted_groups, stored

# Neither tokenizer has a token across the start of a space, tab or line feed that follows other than
# white space, so a text is cut there, and equal parts are encoded once.
PART = re.compile(r"[ \t\n]*[^ \t\n]+|[ \t\n]+")
OTHER_SPACE = re.compile(r"[^\S \t\n]")
CUT = re.compile(r"(?<=\S)(?=[ \t\n])")  # the same cuts, for texts with other white space
REMEMBERED = 400_000  # parts, and tens of characters of parts, that a worker remembers
STEP_DOCS = 200  # documents aligned at a time
CHUNK_DOCS, CHUNK_LINKS = 2**16, 2_000_000  # documents that share a bitmap, and about as many links
DENSE = CHUNK_DOCS // 8  # bytes of a bitmap with a bit for each document; shorter ones list 2-byte numbers
FIELDS = (
    "chunk long, doc int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pair long, planes array<binary>"
)


def _byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: its own, or if that doesn't print, one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Aligned:
    """Parts of texts with their tokens, groups and links, remembered while few enough."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        tokens = json.loads(self.a.to_str())["model"]["vocab"]
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in tokens.items():
            self.a_bytes[k] = bytes(letters.get(c, 0) for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        piece = lambda k: bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
        self.b_bytes = [piece(k) for k in range(self.b.vocab_size())]
        if any(re.search(rb"[^ ] |[\t\n]", b) for k, b in enumerate(self.b_bytes) if not self.b.is_byte(k)):
            raise ValueError("the pieces must not reach from one word into the next")
        self.space = self.b.piece_to_id("▁")
        self.a_sizes = np.fromiter(map(len, self.a_bytes), np.int64)
        self.b_sizes = np.fromiter(map(len, self.b_bytes), np.int64)
        self.names = [b"%d" % k for k in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.groups: list[bytes] = []
        self.counts = array("q")  # of a part: A tokens, B tokens, links, links before; no tokens: they don't give the part back
        self.pairs = array("q")

    def _pieces(self, parts: list[str]) -> list[list[int]]:
        """B's ids; B puts a space before each part, which counts only where the part starts with one."""
        spaced = [p[0] == " " for p in parts]
        found = self.b.encode([p[1:] if s else p for p, s in zip(parts, spaced)], num_threads=1)
        for k, (ids, s) in enumerate(zip(found, spaced)):
            if not s:
                found[k] = ids[1:] if ids[:1] == [self.space] else []
            elif not ids:
                found[k] = [self.space]
        return found

    def learn(self, parts: list[str]) -> None:
        """Align parts that aren't known yet."""
        a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        b = self._pieces(parts)
        text = "".join(parts).encode()
        given_back = lambda ids, names: b"".join(map(names.__getitem__, chain.from_iterable(ids))) == text
        if not (given_back(a, self.a_bytes) and given_back(b, self.b_bytes)):
            for k, part in enumerate(map(str.encode, parts)):
                if b"".join([self.a_bytes[i] for i in a[k]]) != part or b"".join([self.b_bytes[i] for i in b[k]]) != part:
                    a[k] = b[k] = []
        # every part is now as long in A's tokens as in B's, so ends can be compared all at once
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(parts)) for ids in (a, b))
        a_flat, b_flat = list(chain.from_iterable(a)), list(chain.from_iterable(b))
        a_ids, b_ids = np.array(a_flat, np.int64), np.array(b_flat, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        places = np.searchsorted(a_ends, b_ends)
        b_last = np.flatnonzero(a_ends[places] == b_ends)
        a_last = places[b_last]
        links = np.diff(np.searchsorted(a_last, np.concatenate([[0], np.cumsum(n_a)])))
        a_names, b_names = [self.names[i] for i in a_flat], [self.names[i] for i in b_flat]
        a_to, b_to = (a_last + 1).tolist(), (b_last + 1).tolist()
        groups = [
            b"%b|%b" % (b",".join(a_names[p:q]), b",".join(b_names[r:s]))
            for p, q, r, s in zip([0, *a_to], a_to, [0, *b_to], b_to)
        ]
        ends = np.cumsum(links).tolist()
        self.groups += [b";".join(groups[s:e]) for s, e in zip([0, *ends], ends)]
        self.numbers.update(zip(parts, range(len(self.numbers), len(self.numbers) + len(parts))))
        self.characters += len(text)
        before = len(self.pairs) + np.cumsum(links) - links
        self.counts.frombytes(np.column_stack([n_a, n_b, links, before]).tobytes())
        self.pairs.frombytes((a_ids[a_last] * len(self.b_bytes) + b_ids[b_last]).tobytes())

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For each text its counts and the hash of its groups; and of all links the text and the pair."""
        if len(self.numbers) > REMEMBERED or self.characters > 10 * REMEMBERED:
            self.forget()
        cut = [(CUT.split if OTHER_SPACE.search(t) else PART.findall)(f" {t}") if t else [] for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        parts = list(chain.from_iterable(cut))
        if new := list(set(parts).difference(self.numbers)):
            self.learn(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))
        owners = np.repeat(np.arange(len(texts)), sizes)
        known = np.frombuffer(self.counts, np.int64).reshape(-1, 4) if parts else np.empty((0, 4), np.int64)
        counts = known[numbers]
        lost = np.bincount(owners, counts[:, 0] == 0, len(texts)) > 0
        if lost.any():
            numbers, owners = numbers[~lost[owners]], owners[~lost[owners]]
            counts, sizes = known[numbers], np.where(lost, 0, sizes)
        named, ends = [self.groups[n] for n in numbers.tolist()], np.cumsum(sizes).tolist()
        hashes = [hashlib.sha256(b";".join(named[s:e])).hexdigest() if s < e else "" for s, e in zip([0, *ends], ends)]
        totals = np.column_stack([np.bincount(owners, c, len(texts)) for c in counts.T[:3]]).astype(np.int64)
        links, before = counts.T[2:]
        places = np.repeat(before - np.cumsum(links) + links, links) + np.arange(int(links.sum()))
        pairs = np.frombuffer(self.pairs, np.int64)[places] if len(places) else places
        return totals, hashes, np.repeat(owners, links), pairs


@cache
def aligner(byte_level_file: str, piece_file: str) -> Aligned:
    """What a worker knows of two tokenizers, kept from one task to the next."""
    return Aligned(byte_level_file, piece_file)


def bitmap(docs: np.ndarray) -> bytes:
    """Compress ascending document numbers: the numbers themselves while they are shorter than one bit for each document."""
    if 2 * len(docs) < DENSE:
        return docs.astype("<u2").tobytes()
    bits = np.zeros(CHUNK_DOCS, bool)
    bits[docs] = True
    return np.packbits(bits, bitorder="little").tobytes()


def documents_in(data: bytes) -> np.ndarray:
    """The document numbers in a bitmap."""
    if len(data) < DENSE:
        return np.frombuffer(data, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little"))


def bit_count(data: bytes) -> int:
    return len(data) // 2 if len(data) < DENSE else int.from_bytes(data, "little").bit_count()


def merged(a: bytes, b: bytes) -> bytes:
    """The bitmap of documents in either of two."""
    if len(a) == len(b) == DENSE:
        return np.bitwise_or(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)).tobytes()
    return bitmap(np.union1d(documents_in(a), documents_in(b)))


def _postings(docs: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """For each pair its planes."""
    cells, counts = np.unique(pairs * CHUNK_DOCS + docs, return_counts=True)
    pairs, docs = cells // CHUNK_DOCS, cells % CHUNK_DOCS
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ends = np.append(starts[1:], len(pairs))
    most = np.maximum.reduceat(counts, starts) if len(starts) else starts
    planes = []
    for s, e, n in zip(starts.tolist(), ends.tolist(), most.tolist()):
        if n == 1:
            planes.append([bitmap(docs[s:e])])
        else:
            planes.append([bitmap(docs[s:e][counts[s:e] >> p & 1 == 1]) for p in range(n.bit_length())])
    return pairs[starts], planes


def _index(batches: Iterator[pa.RecordBatch], files: tuple[str, str], most_links: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and for each chunk of documents one for each linked pair."""
    aligned, chunk, held, docs, pairs = aligner(*files), TaskContext.get().partitionId() << 32, 0, [], []
    schema = pa.schema(
        [(n, {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<binary>": pa.list_(pa.binary())}[t]) for n, t in
         (f.split(" ") for f in FIELDS.split(", "))]
    )

    def rows(n: int, **columns) -> pa.RecordBatch:
        given = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(given, schema=schema)

    def postings() -> Iterator[pa.RecordBatch]:
        found, planes = _postings(np.concatenate(docs), np.concatenate(pairs))
        for k in range(0, len(found), 10_000):
            part = found[k : k + 10_000]
            yield rows(len(part), chunk=np.full(len(part), chunk), pair=part, planes=planes[k : k + 10_000])
        docs.clear(), pairs.clear()

    for batch in (b.slice(k, STEP_DOCS) for b in batches for k in range(0, b.num_rows, STEP_DOCS)):
        totals, groups, owners, linked = aligned.of(batch.column("text").to_pylist())
        if held + len(totals) > CHUNK_DOCS or pairs and sum(map(len, pairs)) > most_links:
            yield from postings()
            chunk, held = chunk + 1, 0
        n_a, n_b, n_links = totals.T
        yield rows(
            len(totals), chunk=np.full(len(totals), chunk), doc=np.arange(held, held + len(totals)), doc_id=batch.column("doc_id"),
            n_a=n_a, n_b=n_b, n_groups=n_links, n_links=n_links, groups_sha256=groups,
        )
        docs.append(owners + held)
        pairs.append(linked)
        held += len(totals)
    if pairs:
        yield from postings()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents, links = [], []
        for planes in batch.column("planes").to_pylist():
            held = planes[0]
            for plane in planes[1:]:
                held = merged(held, plane)
            documents.append(bit_count(held))
            links.append(sum(bit_count(plane) << p for p, plane in enumerate(planes)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("pair"), pa.array(documents, pa.int64()), pa.array(links, pa.int64())], names=["pair", "documents", "links"]
        )


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document of a chunk, sums over its links: how many are of a best pair, and the pairs' counts."""
    for chunk in sorted_groups(batches, ["chunk"]):
        best, total = np.zeros(CHUNK_DOCS, np.int64), np.zeros(CHUNK_DOCS, np.int64)
        for rows in chunk.to_batches():
            for planes, links, is_best in zip(*(rows.column(c).to_pylist() for c in ("planes", "links", "best"))):
                for p, plane in enumerate(planes):
                    docs = documents_in(plane)
                    total[docs] += links << p
                    if is_best:
                        best[docs] += 1 << p
        docs = np.flatnonzero(total)
        number = pa.array(np.full(len(docs), chunk.column("chunk")[0].as_py()))
        yield pa.RecordBatch.from_arrays(
            [number, pa.array(docs.astype(np.int32)), pa.array(best[docs]), pa.array(total[docs])], names=["chunk", "doc", "n_best", "count_sum"]
        )


def index_links(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align all texts; the stored result has a row for each document and the postings of each pair."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(partial(_index, files=(byte_level_file, piece_file), most_links=CHUNK_LINKS), FIELDS), "token-links")


def pair_counts(index: DataFrame, n_pieces: int) -> DataFrame:
    """``a_id``, ``b_id``, ``documents`` and ``links`` of each linked pair, and ``best``: no pair of this B token has more links."""
    found = index.where("pair is not null").select("pair", "planes").mapInArrow(_counted, "pair long, documents long, links long")
    found = stored(found.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")), "pairs")
    found = found.select("*", F.expr(f"pair div {n_pieces}").alias("a_id"), (F.col("pair") % n_pieces).alias("b_id"))
    most = found.groupBy("b_id").agg(F.max("links").alias("most"))  # at most a row for each piece
    return found.join(F.broadcast(most), "b_id").select("pair", "a_id", "b_id", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers match in each text, and how usual its matches are in all texts.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are left out. Both tokenizers see the text with
    a space before it and no special tokens. Returns one row per row: ``doc_id``; ``n_a`` and ``n_b``, tokens;
    ``n_groups``, the parts between bytes where tokens of both end; ``n_links``, pairs of tokens that end together;
    ``n_best``, links whose pair is the most frequent of its B token, ties included; ``count_sum``, the pairs'
    links in all texts, summed over links; and ``groups_sha256`` of the groups' ids, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no tokens: zeros
    and an empty string. Repeated rows and doc_ids count as documents of their own.
    """
    import sentencepiece

    index = index_links(docs, byte_level_file, piece_file)
    pairs = pair_counts(index, sentencepiece.SentencePieceProcessor(model_file=piece_file).vocab_size())
    postings = index.where("pair is not null").select("chunk", "pair", "planes").join(pairs.select("pair", "links", "best"), "pair")
    back = postings.repartition("chunk").sortWithinPartitions("chunk").select("chunk", "planes", "links", "best")
    back = back.mapInArrow(_returned, "chunk long, doc int, n_best long, count_sum long")
    rows = index.where("pair is null").drop("pair", "planes").join(back, ["chunk", "doc"], "left")
    filled = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256")
