"""Jobs over a folder of corpus tables, each a function ``(spark, folder)`` returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.llm.align import align_tokens
from queuetables.llm.common import read_table
from queuetables.llm.langid import identify_language, learn_languages
from queuetables.llm.lines import drop_repeated_lines
from queuetables.llm.mixing import mix_sources
from queuetables.llm.neardup import near_duplicates
from queuetables.llm.pii import find_personal_data
from queuetables.llm.pieces import segmented
from queuetables.llm.records import new_folder, read_token_ids, write_token_ids
from queuetables.llm.search import search_documents
from queuetables.llm.sharding import place
from queuetables.llm.topk import top_inner_products
from queuetables.llm.vectors import similar_vectors


def hash_remainder(column: str, parts: int) -> Column:
    """A steady number from 0 to ``parts`` - 1 for an id, to hold rows out of training."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by runs of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return top_inner_products(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; three in four labelled ones teach the model."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", hash_remainder("doc_id", 4) == 2)
    return identify_language(docs, learn_languages(docs.where("not held_out")), ["doc_id", "held_out"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with set shares of sources takes from every document."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 256 training shards every document goes to."""
    docs = read_table(spark, folder, "documents").withColumn("size", F.length("text"))
    return place(docs.select("doc_id", "source", "size"), F.col("doc_id"), [f"shard-{k:03d}" for k in range(256)])


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to record files and read back."""
    docs = read_table(spark, folder, "documents")
    manifest = write_token_ids(docs, new_folder(docs), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_ids(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives its text back."""
    return segmented(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` is the SHA-256 of the spans that are valid by form alone, ``spans`` lists all.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokens(read_table(spark, folder, "documents"), *files)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without lines of 20 characters or more that three documents share.

    ``kept_sha256`` is the SHA-256 of the text that stays.
    """
    kept = drop_repeated_lines(read_table(spark, folder, "documents"), least_chars=20, least_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
