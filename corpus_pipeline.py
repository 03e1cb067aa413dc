"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the session, the documents its predecessor left and the
folder of the tables, and returns documents again; the last returns the pieces
of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.llm import line_dedup, mixing, packing, simhash, toxicity
from tickline.llm.common import staged
from tickline.llm.queries import MAX_REPEATS


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier, trained on all labels, doesn't reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of lines that an earlier one has; those that lose all their text go."""
    left = line_dedup.drop_repeated_chunks(docs)
    return left.where("removed_lines = 0 or text <> ''").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle=4, distance=4)


def with_mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents at least once, those of small sources up to twice."""
    return mixing.mix_sources(docs, max_repeats=MAX_REPEATS).select(*docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of up to 1,024."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mixing", with_mixed_sources),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's result is written to the shared folder and reread."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
