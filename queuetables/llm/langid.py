"""Language identification from averaged subword embeddings.

A text's features are its runs of two to four bytes in lower case, hashed into a fixed
number of buckets. The buckets' embeddings are averaged and a linear softmax layer names
the language, both trained together by stochastic gradient descent. Labelled documents
left out of the training set the softmax temperature and the confidence below which a
prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuetables.llm.common import small_batches

BUCKETS = 2**15
RUNS = (2, 3, 4)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)
CHUNK = 2**20


def features(text: str) -> np.ndarray:
    """How often each bucket occurs in ``text``, framed by spaces."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), CHUNK):
        part = data[at : at + CHUNK + max(RUNS) - 1].astype(np.uint32)
        for size in RUNS:
            n = min(CHUNK, len(part) - size + 1)
            if n > 0:
                h = np.full(n, size, np.uint32)
                for k in range(size):
                    h += part[k : k + n] * _FACTORS[k]
                h ^= h >> np.uint32(15)
                h *= np.uint32(0x2C1B3C6D)
                counts += np.bincount(h >> np.uint32(17), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each bucket for each language: embedding times softmax layer
    bias: np.ndarray
    threshold: float

    def probabilities(self, text: str) -> np.ndarray:
        counts = features(text)
        z = counts @ self.weights / counts.sum() + self.bias
        z = np.exp(z - z.max())
        return z / z.sum()


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=-1, keepdims=True))
    return z / z.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 8, seed: int = 5) -> LanguageModel:
    """Fit a model to (language, buckets, counts); every fifth example only calibrates it."""
    languages = sorted({x[0] for x in examples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1 / size, 1 / size, (BUCKETS, size))
    layer, bias = np.zeros((size, len(languages))), np.zeros(len(languages))
    data = [(languages.index(lang), buckets, counts) for lang, buckets, counts in examples]
    fit = [x for k, x in enumerate(data) if k % 5 or len(data) < 50]
    held = [x for k, x in enumerate(data) if not k % 5]
    steps, step = epochs * len(fit), 0
    for _ in range(epochs):
        for k in rng.permutation(len(fit)):
            y, buckets, counts = fit[k]
            share = counts / counts.sum()
            rate = 2.0 * (1 - step / steps)
            step += 1
            rows = embedding[buckets]
            mean = share @ rows
            error = _softmax(mean @ layer + bias)
            error[y] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # the rate follows the number of features, as each gets only its share of the gradient
            embedding[buckets] = rows - rate * np.outer(share * min(len(buckets), 100), back)
    z = np.array([counts @ embedding[buckets] @ layer / counts.sum() + bias for _, buckets, counts in held])
    y = np.array([x[0] for x in held])

    def loss(scale: float) -> float:
        """Cross entropy if one label in a hundred is wrong, so that no prediction gets too sure."""
        log_p = np.log(_softmax(z * scale) + 1e-12)
        return -(0.99 * log_p[np.arange(len(y)), y] + 0.01 * log_p.mean(axis=1)).mean()

    scale = min((0.1, 0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    sure = _softmax(z * scale)
    right = sure.max(axis=1)[sure.argmax(axis=1) == y]
    # the least sure right prediction passes, and so does half its distance to a blind guess
    blind = 1 / len(languages)
    threshold = blind + (right.min(initial=1.0) - blind) / 2 if len(right) else blind
    return LanguageModel(languages, embedding @ layer * scale, bias * scale, float(min(threshold, 0.5)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [features(t) for t in batch.column("text").to_pylist()]
        found = [np.flatnonzero(c) for c in counts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("lang"),
                pa.array([f.astype(np.uint16).tobytes() for f in found], pa.binary()),
                pa.array([c[f].astype(np.int32).tobytes() for c, f in zip(counts, found)], pa.binary()),
            ],
            names=["doc_id", "lang", "buckets", "counts"],
        )


def learn_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Train on at most ``per_language`` documents of each language, picked by a hash of doc_id.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows without a text or language teach nothing.
    """
    small_batches(docs.sparkSession)
    named = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = named.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    sample = named.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = sample.mapInArrow(_examples, "doc_id long, lang string, buckets binary, counts binary").toArrow()
    column = lambda name: rows.column(name).to_pylist()
    found = sorted(zip(column("doc_id"), column("lang"), column("buckets"), column("counts")), key=lambda r: r[0])
    del rows
    return train([(lang, np.frombuffer(b, np.uint16), np.frombuffer(c, np.int32)) for _, lang, b, c in found])


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores, accepted = [], [], []
        for text in batch.column("text").to_pylist():
            if text is None or not model.languages or not any(map(str.isalpha, text)):
                names.append("und")
                scores.append(0.0)
                accepted.append(False)
                continue
            p = model.probabilities(text)
            best = int(p.argmax())
            names.append(model.languages[best])
            scores.append(float(p[best]))
            accepted.append(bool(p[best] >= model.threshold))
        predicted = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), *predicted], names=[*keep, "lang_pred", "score", "accepted"]
        )


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1) and ``accepted`` for each row, after its columns ``keep`` (all if None).

    Only ``text`` is looked at. Null texts and those without a letter, and all texts if the
    model knows no language, are ``und`` with score 0 and not accepted. Columns of ``docs`` with
    the names of the new ones are left out.
    """
    small_batches(docs.sparkSession)
    added = ("lang_pred", "score", "accepted")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    rows = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = StructType([rows.schema[c] for c in keep])
    schema = schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return rows.mapInArrow(partial(_predict, model=model, keep=keep), schema)
