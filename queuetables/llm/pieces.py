"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice. A forward pass sums the weights of all
ways to reach each place; from the end backwards, pieces are then drawn in proportion to
these sums. Random numbers follow from a hash of the row's key, so a row is always cut the
same way. Pieces are matched as bytes, where the vocabulary's mark for a space is a space, and
every byte has a piece of its own, so decoding returns exactly the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuetables.llm.common import byte_values, mixed, small_batches

LONGEST = 16  # bytes; the few pieces that are longer aren't used
# Pieces don't cross the borders of these runs: a word with the space before it, or white space.
# A word of over 31 bytes is several runs.
RUN = re.compile(rb" ?[^\s]{1,31}|\s{1,31}")
BLOCK_RUNS = 100_000  # runs drawn at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Numbers(dict):
    """Numbers from 0 for keys in the order of their first use."""

    def __missing__(self, key: bytes) -> int:
        value = self[key] = len(self)
        return value


class Pieces:
    """A vocabulary as arrays. Its ranks stand for frequencies by Zipf's law.

    A piece of rank r weighs (r + 1) ** -``sharpness``: the higher, the fewer and the more
    frequent the pieces drawn.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.vocab_size()
        self.bytes = [b""] * n
        longer: dict[int, list[tuple[bytes, int, float]]] = {}
        single = {}
        for k in range(n):
            if model.is_byte(k):
                value = int(model.id_to_piece(k)[3:5], 16)
                self.bytes[k] = bytes([value])
                single.setdefault(value, (k, n))
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                data = self.bytes[k] = model.id_to_piece(k).replace("▁", " ").encode()
                rank = -model.get_score(k)
                if len(data) == 1:
                    single[data[0]] = (k, rank)
                elif len(data) <= LONGEST:
                    longer.setdefault(len(data), []).append((data, k, (rank + 1.0) ** -sharpness))
        if len(single) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        hashes, ids, weights = [], [], []
        for size, found in longer.items():
            data, k, weight = zip(*found)
            m = np.frombuffer(b"".join(data), np.uint8).reshape(-1, size)
            h = np.zeros(len(m), np.uint64)
            for column in m.T:
                h = self._longer(h, column)
            hashes.append(h)
            ids.append(k)
            weights.append(weight)
        order = np.argsort(np.concatenate(hashes))
        self.hashes = np.concatenate(hashes)[order]
        self.ids, self.weights = np.concatenate(ids)[order].astype(np.int32), np.concatenate(weights)[order]
        self.sizes = np.fromiter(map(len, self.bytes), np.int64, n)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.single_ids = np.array([single[b][0] for b in range(256)], np.int32)
        self.single_weights = np.array([(single[b][1] + 1.0) ** -sharpness for b in range(256)])
        self.maybe = np.zeros(2**20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _longer(h: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of strings with one byte more."""
        h = (h + b.astype(np.uint64) + np.uint64(1)) * _STEP
        return h ^ (h >> np.uint64(29))

    def lattice(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each run and end in it: by the last piece's length, summed chances and piece ids.

        Returns the row of each run's start, and the two tables; the row of end e is e - 1 later.
        """
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        first = np.cumsum(lengths) - lengths
        chances = np.ones((int(lengths.sum()), LONGEST), np.float32)
        chosen = np.zeros((len(chances), LONGEST), np.int32)
        for size in np.unique(lengths):
            which = np.flatnonzero(lengths == size)
            m = np.frombuffer(b"".join([runs[k] for k in which]), np.uint8).reshape(-1, size)
            reach = min(size, LONGEST)
            weights = np.zeros((reach, len(m), size))  # by length - 1 and start
            ids = np.zeros((reach, len(m), size), np.int32)
            weights[0], ids[0] = self.single_weights[m], self.single_ids[m]
            h = self._longer(np.zeros(m.shape, np.uint64), m)
            for extra in range(1, reach):
                h = self._longer(h[:, :-1], m[:, extra:])
                row, start = np.nonzero(self.maybe[h >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, h[row, start]), len(self.hashes) - 1)
                same = self.hashes[at] == h[row, start]
                row, start, at = row[same], start[same], at[same]
                weights[extra, row, start], ids[extra, row, start] = self.weights[at], self.ids[at]
            total = np.ones((len(m), size + 1))
            for end in range(1, size + 1):
                span = np.arange(min(end, reach))
                ways = weights[span, :, end - 1 - span] * total[:, end - 1 - span].T
                sums = np.cumsum(ways, axis=0)
                total[:, end] = sums[-1]
                rows = first[which] + end - 1
                chances[rows, : len(span)] = (sums / sums[-1]).T
                chances[rows, len(span) - 1 :] = 1
                chosen[rows, : len(span)] = ids[span, :, end - 1 - span].T
        return first, chances, chosen

    def sample(self, texts: list[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drawn pieces of all texts one after another, and how many each text has.

        Runs are drawn in blocks, so that memory doesn't grow with the length of texts.
        """
        block: list[bytes] = []
        states: list[np.ndarray] = []
        pieces, counts = [], np.zeros(len(texts), np.int64)
        owners: list[tuple[int, int]] = []  # text and its number of runs in the block

        def draw() -> None:
            ids, drawn = self._draw(block, np.concatenate(states))
            ends = np.cumsum([n for _, n in owners])
            totals = np.concatenate([[0], np.cumsum(drawn)])[np.concatenate([[0], ends])]
            for (text, _), n in zip(owners, np.diff(totals)):
                counts[text] += n
            pieces.append(ids)
            block.clear(), states.clear(), owners.clear()

        for k, text in enumerate(texts):
            runs = (m.group() for m in RUN.finditer(text))
            place = 0
            while part := list(islice(runs, BLOCK_RUNS - len(block))):
                places = np.arange(place, place + len(part), dtype=np.uint64)
                states.append(mixed(seeds[k] + places * _STEP))
                owners.append((k, len(part)))
                block += part
                place += len(part)
                if len(block) == BLOCK_RUNS:
                    draw()
        if block:
            draw()
        return np.concatenate([np.empty(0, np.int32), *pieces]), counts

    def _draw(self, all_runs: list[bytes], state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces drawn for runs one after another, and how many each run has."""
        numbers = Numbers()
        which = np.fromiter(map(numbers.__getitem__, all_runs), np.int64, len(all_runs))
        runs = list(numbers)
        first, chances, chosen = self.lattice(runs)
        end = np.fromiter(map(len, runs), np.int64, len(runs))[which]
        alive, steps = np.arange(len(which)), []
        drawn = np.zeros(len(which), np.int64)
        while len(alive):
            rows = first[which[alive]] + end[alive] - 1
            state[alive] = mixed(state[alive] + _STEP)
            u = ((state[alive] >> np.uint64(40)) / np.float64(2**24)).astype(np.float32)
            size = (chances[rows] <= u[:, None]).sum(axis=1)
            steps.append((alive, chosen[rows, size]))
            drawn[alive] += 1
            end[alive] -= size + 1
            alive = alive[end[alive] > 0]
        last = np.cumsum(drawn) - 1
        out = np.empty(int(drawn.sum()), np.int32)
        for k, (rows, ids) in enumerate(steps):
            out[last[rows] - k] = ids
        return out, drawn

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all pieces in a row, and where each piece ends."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.flat[places].tobytes(), ends


@cache
def vocabulary(model_file: str, sharpness: float = 1.0) -> Pieces:
    """A vocabulary, read once by each worker."""
    return Pieces(model_file, sharpness)


def _encode(batches: Iterator[pa.RecordBatch], model_file: str, sharpness: float, seed: int) -> Iterator[pa.RecordBatch]:
    pieces = vocabulary(model_file, sharpness)
    for batch in batches:
        texts = byte_values(batch.column("text"))
        seeds = [xxhash.xxh3_64_intdigest(str(k).encode(), seed) for k in batch.column("doc_id").to_pylist()]
        ids, counts = pieces.sample([t or b"" for t in texts], np.array(seeds, np.uint64))
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        rows = pa.ListArray.from_arrays(ends, pa.array(ids), mask=pa.array([t is None for t in texts]))
        yield pa.RecordBatch.from_arrays([*batch.columns, rows], names=[*batch.schema.names, "pieces"])


def _keyed_texts(docs: DataFrame) -> DataFrame:
    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """``doc_id``, ``text`` and ``pieces``, a sampled segmentation of the text as piece ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Rows of equal doc_id, text and
    ``seed`` get equal pieces; another seed gives another sample. A null text has null pieces, an empty one none.
    """
    encode = partial(_encode, model_file=model_file, sharpness=sharpness, seed=seed)
    return _keyed_texts(docs).mapInArrow(encode, "doc_id long, text string, pieces array<int>")


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    pieces = vocabulary(model_file, 1.0)
    for batch in batches:
        column = batch.column("pieces")
        data, ends = pieces.decode(column.flatten().to_numpy())
        counts = np.nan_to_num(np.asarray(pc.list_value_length(column).to_numpy(zero_copy_only=False), float)).astype(np.int64)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        given = pa.array(column.is_valid().to_numpy(zero_copy_only=False))
        decoded = pa.StringArray.from_buffers(len(column), pa.py_buffer(bounds.tobytes()), pa.py_buffer(data))
        decoded = pc.if_else(given, decoded, pa.scalar(None, pa.string()))
        yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of ``pieces``; it replaces one of that name."""
    small_batches(encoded.sparkSession)
    rows = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(partial(_decode, model_file=model_file), f"{fields}, decoded string")


def _segment(batches: Iterator[pa.RecordBatch], model_file: str, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in _decode(_encode(batches, model_file, 1.0, seed), model_file):
        text, decoded = batch.column("text"), batch.column("decoded")
        same = pc.if_else(pc.is_null(text), pc.is_null(decoded), pc.fill_null(pc.equal(text, decoded), False))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pieces"), same], names=["doc_id", "pieces", "lossless"])


def segmented(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """``doc_id``, ``pieces``, ``n_pieces`` and ``lossless`` (decoding the pieces gives the text back) of each row.

    One Python worker encodes and decodes a text, so that a task holds one vocabulary and texts travel once.
    """
    rows = _keyed_texts(docs).mapInArrow(partial(_segment, model_file=model_file, seed=seed), "doc_id long, pieces array<int>, lossless boolean")
    return rows.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "lossless")
