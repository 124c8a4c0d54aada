"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url, html) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import divergence, exact_dedup, html_text, mixing, near_dedup, packing, personal_data
from clickstar.llm import quality_classifier, quality_rules, repeats, secrets, toxicity
from clickstar.llm.common import ready


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for all of equal text."""
    return exact_dedup.exact_copies(table(spark, tables_dir, "documents"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return (mixing.mix_sources(table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "first_word", "part_words"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether the threshold table keeps it."""
    return quality_rules.quality_rules(table(spark, tables_dir, "documents"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts per known format, their digest and all spans."""
    found = secrets.secret_spans(table(spark, tables_dir, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secrets.FORMATS]
    base = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, placed gaplessly in sequences of 4096 tokens."""
    return packing.packed_documents(table(spark, tables_dir, "documents"))


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    return repeats.repeated_strings(table(spark, tables_dir, "documents")).drop("spans")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_dedup.near_copies(table(spark, tables_dir, "documents"))


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_classifier.classify_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned toxicity score of every document."""
    return toxicity.classify_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each language's sources are apart, and the terms that mark each source."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts per known format, their digest and all spans."""
    found = personal_data.personal_spans(table(spark, tables_dir, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    base = F.filter("found", lambda s: s["kind"] != "other")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
