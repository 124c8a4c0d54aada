"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import new_work_dir, shared_dir

# White space between words: the blank and the ASCII controls tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def count_words(text: Column) -> Column:
    """Number of runs of characters other than white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage, so later steps survive lost executors without repeating
    earlier ones, and fixes values such as generated ids.  ``batch_rows`` bounds the
    batches that go to Python meanwhile, for steps that need much memory for each text.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, purpose), spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(batch_rows or before))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def without_repeated_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and text.

    ``rows`` has a ``doc_id`` for each row of ``docs``.  Only documents whose id recurs there
    are compared, so a table without repeats is not shuffled.  The ids are stored, as Spark
    plans the joins by their size.
    """
    again = stored(rows.groupBy(F.col("doc_id").alias("_id")).count().filter("count > 1").select("_id"), "repeated")
    if again.isEmpty():
        return docs
    recurs = docs["doc_id"].eqNullSafe(again["_id"])
    return (docs.join(again, recurs, "left_anti")
            .unionByName(docs.join(again, recurs, "left_semi").dropDuplicates(["doc_id", "text"])))


def ready(spark: SparkSession) -> SparkSession:
    """The session with its shared checkpoint folder set."""
    shared_dir(spark)
    return spark
