"""Stored daily reports, and how late events bring them up to date.

``ReportStore`` keeps the cleaned views and the reports made from them as tables below
one folder, each partitioned by event day.  The views come in batches, one folder per
batch.  A later batch changes only the report days that its new events fall on, whose
folders are replaced; the files of all other days stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.operators import events, traffic
from clickstar.schema import RECORD_SCHEMA

CLEAN_VIEWS = "clean_views"
# Each report and the column that names what it counts.
REPORTS = {
    "daily_product_views": "product_id",
    "daily_store_views": "store_id",
    "browser_daily_views": "browser_family",
    "daily_active_users": None,
}
MEASURES = ["views", "devices", "users", "ips"]


class ReportStore:
    """Cleaned views and daily reports below ``root``.

    Every step can be repeated after a failure: a batch replaces its own views, and a
    day's report rows are always computed from all stored views of the day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        empty = events.clean_views(spark.createDataFrame([], RECORD_SCHEMA), keep_position=True)
        self.views_schema = T.StructType([*empty.schema.fields, T.StructField("batch_id", T.IntegerType()),
                                          T.StructField("event_date", T.DateType())])
        self.report_schemas = {name: getattr(traffic, name)(empty).schema for name in REPORTS}

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def views(self) -> DataFrame:
        return self.spark.read.schema(self.views_schema).parquet(self.path(CLEAN_VIEWS))

    def report(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.report_schemas[name]).parquet(self.path(name))

    @staticmethod
    def _by_day(df: DataFrame) -> DataFrame:
        """Rows of a day together, in files of even size: a busy day is split, small ones are joined."""
        return df.hint("rebalance", "event_date")

    def _write_views(self, views: DataFrame, batch_id: int) -> None:
        dated = views.withColumn("event_date", F.to_date("event_time"))
        (self._by_day(dated).write.mode("overwrite").partitionBy("event_date")
         .parquet(f"{self.path(CLEAN_VIEWS)}/batch_id={int(batch_id)}"))

    def build(self, records: DataFrame) -> None:
        """Store the views of ``records`` as batch 0 of a new or emptied store, and all reports from them."""
        (self._by_day(events.clean_views(records, keep_position=True).withColumn("batch_id", F.lit(0)).withColumn("event_date", F.to_date("event_time")))
         .write.mode("overwrite").partitionBy("batch_id", "event_date").parquet(self.path(CLEAN_VIEWS)))
        for name in REPORTS:
            self._by_day(getattr(traffic, name)(self.views())).write.mode("overwrite").partitionBy("event_date").parquet(self.path(name))

    def restate(self, records: DataFrame, batch_id: int) -> list:
        """Take in records that arrived after all earlier batches; return the event days they touch.

        A re-delivery of a stored event is no new event and touches nothing.  Only the
        days' dates come to the driver.
        """
        # An event without an id is known by its place in the topic.
        event = F.coalesce("original_id", F.concat_ws(":", F.lit("@"), "partition", "offset"))
        known = self.views().filter(F.col("batch_id") < batch_id).select(event.alias("_event"))
        new = events.clean_views(records, keep_position=True).withColumn("_event", event)
        self._write_views(new.join(known, "_event", "left_anti").drop("_event"), batch_id)
        days = [r[0] for r in self.views().filter(f"batch_id = {int(batch_id)} AND event_date IS NOT NULL")
                .select("event_date").distinct().collect()]
        if days:
            touched = self.views().filter(F.col("event_date").isin(days))
            for name in REPORTS:
                (self._by_day(getattr(traffic, name)(touched)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("event_date").parquet(self.path(name)))
        return sorted(days)

    def rows(self, days: list | None = None) -> DataFrame:
        """All stored report rows as one list, or those of some days."""
        out = None
        for name, item in REPORTS.items():
            df = self.report(name)
            df = df if days is None else df.filter(F.col("event_date").isin(days) if days else F.lit(False))
            part = df.select(F.lit(name).alias("report"), "event_date",
                             (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
                             *[(F.col(m) if m in df.columns else F.lit(None)).cast("long").alias(m) for m in MEASURES])
            out = part if out is None else out.unionByName(part)
        return out
