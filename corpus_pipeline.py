"""From raw documents to segmented training text, in stages that each read the last one's result.

Documents without a recognised language go; one of each group of near-duplicates stays;
personal data is masked; documents are repeated or left out so that sources reach their
shares; what remains is cut into subword pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.llm.common import read_table, stored
from queuetables.llm.langid import identify_language, learn_languages
from queuetables.llm.mixing import mix_sources
from queuetables.llm.neardup import near_duplicates
from queuetables.llm.pieces import segmented
from queuetables.llm.pii import mask_personal_data
from queuetables.llm.queries import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised, as text without letters."""
    return identify_language(docs, learn_languages(docs)).where("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents alike in four of five runs of five words, keep the one with the smallest doc_id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count the characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share of words.

    Rows that repeat a doc_id, or have none, are all taken as often as the one taken most.
    """
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(docs.columns)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every text into sampled subword pieces."""
    return segmented(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_people),
    ("mix", mix),
    ("pieces", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's rows are stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
