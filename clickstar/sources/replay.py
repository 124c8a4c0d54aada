"""Replaying an exported topic as a stream, oldest records first.

A stream learns from the times it has seen which events are late, so an export must
reach it in the order in which its records were written.  It is fed in slices of whole
days; each slice is written by many tasks and read as one micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SLICES = 6


def day_slices(records: DataFrame, slices: int = SLICES) -> list[list]:
    """The records' days in at most ``slices`` groups, oldest first."""
    days = [r[0] for r in records.select(F.to_date("timestamp").alias("day")).distinct().orderBy("day").collect()]
    n = max(1, min(slices, len(days)))
    return [group for i in range(n) if (group := days[i * len(days) // n:(i + 1) * len(days) // n])]


def replay(records: DataFrame, folder: str, start: Callable[[], StreamingQuery], slices: int = SLICES) -> None:
    """Write ``records`` to ``folder`` slice by slice, and let ``start`` drain it after each.

    ``start`` starts a query that reads the folder, stops once all is read, and goes on from
    its own checkpoint.
    """
    for days in day_slices(records, slices):
        records.filter(F.to_date("timestamp").isin(days)).write.mode("append").parquet(folder)
        start().awaitTermination()
