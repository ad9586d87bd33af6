"""Token ids of documents in binary record files, with an index for reads in any order.

A data file is a run of records. A record is the payload's length (8 bytes), a masked CRC-32
of these 8 bytes, the payload and its masked CRC-32 (4 bytes each); all numbers are
little-endian. The payload is the ids, 2 bytes each if the vocabulary has at most 65,536, else 4. The index file beside it has one entry
of 20 bytes for each record: the document's id, the record's offset and its number of ids.
"""

from __future__ import annotations

import json
import struct
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuetables.llm.common import byte_values, small_batches, stored
from queuetables.sources.tables import work_dir

ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n", "<u4")])
NO_ID = -(2**63)  # stands for a null doc_id
REMEMBERED = 1_000_000  # words whose ids a worker remembers


def masked_crc(data: bytes) -> int:
    """CRC-32 turned by 15 bits plus a constant, as a checksum of data that holds checksums needs."""
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(file) -> bytes:
    """The payload of the record at the file's position; raises ValueError if it is damaged."""
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path in it."""
    return fs.FileSystem.from_uri("/" + path.lstrip("/") if path.startswith("/") else path)


class WordIds(dict):
    """The packed token ids of words, for tokenizers that drop white space and don't look past it.

    Most rare words are a run of letters and perhaps punctuation. A tokenizer that lowers case and
    splits letters from all else gives such a run to its BPE model as it is, so the model is asked directly;
    all other words take the tokenizer's full way.
    """

    PUNCTUATION = b".,!?;:*#$%&\"')"

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4")
        self.end = np.array(end_id, self.type).tobytes()
        spec = json.loads(self.tokenizer.to_str())
        self.lowers = '"Lowercase"' in json.dumps(spec["normalizer"])
        splits = json.dumps(spec["pre_tokenizer"])
        self.letter_runs = self.lowers and r"|[\\p{L}]+|" in splits and '"ByteLevel"' in splits
        # byte-level models write a byte as the character of its number, or if that doesn't print, as one from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}

    def words(self, text: bytes | None) -> list[bytes]:
        """White space apart; upper case only matters where special tokens may stand."""
        if not text:
            return []
        return (text.lower() if self.lowers and b"<|" not in text else text).split()

    def _full(self, found: list[bytes]) -> None:
        for k in range(0, len(found), 10_000):
            part = found[k : k + 10_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.update((w, np.array(e.ids, self.type).tobytes()) for w, e in zip(part, encoded))

    def learn(self, found: set[bytes]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        parts, other = [], set()
        for word in found:
            if word in self:
                continue
            letters = word.rstrip(self.PUNCTUATION)
            text = letters.decode()
            if self.letter_runs and text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                parts.append((word, letters, word[len(letters) :]))
                other.add(word[len(letters) :])
            else:
                other.add(word)
        self._full([w for w in other if w not in self])
        # arrays have the machine's byte order, which is little-endian wherever Spark runs
        tokenize, letter = self.tokenizer.model.tokenize, self.letters.__getitem__
        for word, letters, rest in parts:
            ids = [t.id for t in tokenize(letters.decode() if letters.isascii() else "".join(map(letter, letters)))]
            self[word] = array(self.type.char, ids).tobytes() + self[rest]


@cache
def word_ids(tokenizer_file: str, end_id: int) -> WordIds:
    """What a worker knows of a tokenizer, kept from one task to the next."""
    return WordIds(tokenizer_file, end_id)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents; a retried task writes new files and only those are named."""
    context, ids = TaskContext.get(), word_ids(tokenizer_file, end_id)
    system, root = opened(folder)
    name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}"
    offset, entries = 0, []
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/{name}.records") as out:
        for batch in batches:
            texts = [*map(ids.words, byte_values(batch.column("text")))]
            ids.learn(set().union(*texts))
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts):
                payload = b"".join(map(ids.__getitem__, text)) + ids.end
                entries.append((NO_ID if doc is None else doc, offset, len(payload) // ids.type.itemsize))
                offset += out.write(frame(payload))
    index = np.array(entries, ENTRY)
    with system.open_output_stream(f"{root}/{name}.index") as out:
        out.write(index.tobytes())
    if len(index):
        yield pa.RecordBatch.from_pydict(
            {"part": [context.partitionId()], "file": [f"{folder}/{name}"], "records": [len(index)], "ids": [int(index["n"].sum())]}
        )


def write_token_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode all texts, append ``end_id`` to each, and write them in ascending order of doc_id.

    ``folder`` is a path or URI that all executors share; each partition writes one pair of files.
    Returns the manifest, ``part``, ``file``, ``records`` and ``ids``; files it doesn't name come from
    failed attempts. Special tokens aren't added. Null and empty texts give the end alone. Rows
    without a doc_id come first. The tokenizer must drop white space.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = partial(_write, folder=folder, tokenizer_file=tokenizer_file, end_id=end_id)
    return stored(rows.mapInArrow(write, "part long, file string, records long, ids long"), "manifest")


def unpacked(payload: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a payload."""
    return np.frombuffer(payload, f"<u{len(payload) // int(n)}").astype("<u4")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, start in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
        system, path = opened(file)
        with system.open_input_stream(f"{path}.index") as f:
            index = np.frombuffer(f.read(), ENTRY)
        starts = start + np.cumsum(index["n"].astype(np.int64)) - index["n"]
        with system.open_input_stream(f"{path}.records", buffer_size=2**20) as f:
            for k in range(0, len(index), 1000):
                part = index[k : k + 1000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part["doc_id"], mask=part["doc_id"] == NO_ID),
                        pa.array(starts[k : k + 1000]),
                        pa.array([unpacked(read_record(f), e["n"]).tobytes() for e in part], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )


def read_token_ids(manifest: DataFrame) -> DataFrame:
    """Every record of the files of a manifest: ``doc_id``, ``start`` (ids before it) and ``ids`` (packed, 4 bytes each).

    A damaged file fails the job.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    files = files.select("file", "start").repartition(max(1, manifest.count()))
    return files.mapInArrow(_read, "doc_id long, start long, ids binary")


def read_at(file: str, entry: np.void) -> np.ndarray:
    """The ids of one index entry of ``file``, whatever was read before."""
    system, path = opened(file)
    with system.open_input_file(f"{path}.records") as f:
        f.seek(int(entry["offset"]))
        return unpacked(read_record(f), entry["n"])


def new_folder(docs: DataFrame) -> str:
    """A fresh shared folder for record files."""
    return work_dir(docs.sparkSession, "token-ids")
