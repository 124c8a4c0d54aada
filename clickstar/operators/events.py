"""From topic records to curated events.

decode → parse → normalise → curate is a chain of narrow projections: it never
drops or reorders rows, so batch and streaming inputs share it unchanged.  Only
``record_dedup``, ``redelivery_report`` and ``clean_views`` shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.payload import decode_payload as _decode
from clickstar.functions.payload import is_json_object, mark_rejections, options_to_json
from clickstar.functions.time import epoch_to_timestamp
from clickstar.schema import (CURATED_COLUMNS, NORMALIZED_COLUMNS, RAW_EVENT_SCHEMA, RAW_FIELDS, RECORD_COLUMNS,
                              RECORD_SCHEMA)

_RECORD_POSITION = ["topic", "partition", "offset"]


def parse_payload(payload: Column) -> Column:
    """The raw event struct of a JSON payload, parsed permissively.

    Field names match exactly; a field of the wrong type becomes NULL while the
    others survive; single quotes and bare NaN are read; a payload that is not a
    JSON object gives an all-NULL event.  No row is ever dropped.
    """
    return F.from_json(payload, RAW_EVENT_SCHEMA)


def decode_payload(records: DataFrame) -> DataFrame:
    """partition, offset and the value bytes as payload text."""
    return records.select("partition", "offset", _decode(F.col("value")).alias("payload"))


def parse_events(records: DataFrame, keep: list[str] | tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per record: the ``keep`` columns plus the 21 raw event fields."""
    payload = _decode(F.col("value"))
    parsed = records.select(*keep, payload.alias("_payload"), parse_payload(payload).alias("_event"))
    fields = {n: F.col("_event")[n] for n in RAW_FIELDS}
    fields["time_stamp"] = _bare_number(F.col("_payload"), "time_stamp", fields["time_stamp"])
    return parsed.select(*keep, *[c.alias(n) for n, c in fields.items()])


def _bare_number(payload: Column, name: str, number: Column) -> Column:
    """``number``, but NULL for the texts ``"NaN"`` and ``"Infinity"``, which the parser takes for numbers.

    Only for such numbers the payload is searched for a value in quotes; it is not parsed again.
    """
    odd = F.isnan(number) | (F.abs(number) == F.lit(float("inf")))
    quoted = payload.rlike(rf"""["']{name}["']\s*:\s*["']""")
    return F.when(odd, F.when(~quoted, number)).otherwise(number)


def normalize_events(events: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add event_time and option_json, drop their inputs, rename _id to original_id."""
    cols = {
        "original_id": F.col("_id"),
        "event_time": epoch_to_timestamp(F.col("time_stamp")),
        "option_json": options_to_json(F.col("option")),
    }
    return events.select(*keep, *[cols[n].alias(n) if n in cols else F.col(n) for n in NORMALIZED_COLUMNS])


def curate_events(normalized: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The 20 curated columns in their fixed order."""
    return normalized.select(*keep, *CURATED_COLUMNS)


def curated_from_raw(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Curated events of typed raw events (landed files or parsed payloads)."""
    return curate_events(normalize_events(raw, keep), keep)


def curated_events(records: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Curated events of topic records, one per record row, nothing filtered."""
    keep = tuple(keep)
    return curated_from_raw(parse_events(records, keep=keep), keep)


def validate_messages(records: DataFrame) -> DataFrame:
    """One row per distinct record position with ``accepted`` and its ``reason``.

    Copies of a position are identical, so they are dropped after the payload is judged
    and payloads are not shuffled.
    """
    marked = mark_rejections(records.select(*_RECORD_POSITION, "value")).select(*_RECORD_POSITION, "reason")
    return marked.distinct().select("partition", "offset", F.col("reason").isNull().alias("accepted"), "reason")


def split_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) record rows; rejected rows carry a ``reason`` column.

    Every row lands in exactly one side, so the two counts add up to the input.
    """
    marked = mark_rejections(records)
    return (marked.filter(F.col("reason").isNull()).drop("reason"),
            marked.filter(F.col("reason").isNotNull()))


def record_dedup(records: DataFrame) -> DataFrame:
    """One row per record position; copies of a position are identical rows.

    ``distinct`` keeps the aggregation hash-based with map-side combining (a
    first-value aggregate over binary payloads would fall back to sorting).
    """
    return records.select(*RECORD_COLUMNS).distinct()


def redelivery_report(records: DataFrame) -> DataFrame:
    """Event ids carried by two or more distinct records, with their first copy."""
    ids = parse_events(records, keep=("topic", "partition", "offset", "timestamp")) \
        .select("topic", "partition", "offset", "timestamp", F.col("_id").alias("original_id")) \
        .filter(F.col("original_id").isNotNull())
    first = F.struct("timestamp", "partition", "offset")
    return (ids.distinct()
            .groupBy("original_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(first).alias("_first"))
            .filter(F.col("copies") >= 2)
            .select("original_id", "copies",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"),
                    F.col("_first.timestamp").alias("first_time")))


def accepted_object_records(records: DataFrame) -> DataFrame:
    """Record rows whose payload is strict JSON and an object."""
    return (mark_rejections(records, reason="_reason")
            .filter(F.col("_reason").isNull() & is_json_object(F.col("value")))
            .drop("_reason"))


def clean_views(records: DataFrame, keep_position: bool = False) -> DataFrame:
    """Curated, validated events with repeated records and re-deliveries removed.

    Keeps accepted JSON objects, adds ``record_time`` and, per non-NULL
    original_id, keeps the earliest copy (record time, then partition, then
    offset).  An event without an id is keyed by its record position instead, so
    the same single shuffle also drops identical repeated record rows.
    """
    keep = ("topic", "partition", "offset", "timestamp")
    curated = curated_events(accepted_object_records(records), keep=keep)
    no_id = F.col("original_id").isNull()
    w = Window.partitionBy(
        "original_id",
        F.when(no_id, F.col("topic")), F.when(no_id, F.col("partition")), F.when(no_id, F.col("offset")),
    ).orderBy("timestamp", "partition", "offset")
    out = (curated.withColumn("_rank", F.row_number().over(w))
           .filter(F.col("_rank") == 1)
           .withColumnRenamed("timestamp", "record_time"))
    extra = ["partition", "offset"] if keep_position else []
    return out.select(*CURATED_COLUMNS, "record_time", *extra)
