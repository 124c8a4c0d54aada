"""Training corpus from raw documents: judge quality, remove copies, mix sources, pack sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is stored
as Parquet and is the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import exact_dedup, mixing, near_dedup, packing
from clickstar.llm import quality_classifier as quality
from clickstar.llm.common import BATCH_ROWS, stored
from clickstar.llm.jobs import table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not reject.

    Whole texts go to Python, so from here on the session sends it few rows at once.
    """
    spark.conf.set(BATCH_ROWS, "1000")
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= quality.KEEP_FROM)


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_dedup.without_near_copies(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often and as far as their sources' weights take them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences: every piece with its ids, sequence and offset."""
    return packing.packed_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_near_copies),
    ("source mix", weighted_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
