"""Event-time conversions and calendar parts, all read in the session time zone (UTC)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's timestamp range, from 0001-01-01 to before 10000-01-01 UTC, in microseconds.
_MIN_MICROS = -62135596800000000
_END_MICROS = 253402300800000000

LOCAL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def epoch_to_timestamp(epoch: Column, unit_seconds: float = 1000.0) -> Column:
    """Epoch time as a double (milliseconds by default) to a timestamp.

    The seconds value ``epoch / unit_seconds`` is scaled to microseconds and
    truncated toward zero, as Spark's non-ANSI cast does, so the sub-second
    fraction is kept.  NULL, NaN, infinite and out-of-range input give NULL under
    either ANSI setting.  Pass ``unit_seconds=1.0`` for epoch-second producers.
    """
    micros = (epoch / F.lit(float(unit_seconds))) * F.lit(1000000.0)
    valid = ~F.isnan(epoch) & (micros >= F.lit(float(_MIN_MICROS))) & (micros < F.lit(float(_END_MICROS)))
    return F.when(valid, F.timestamp_micros(micros.cast("long")))


def date_key(ts: Column) -> Column:
    """The day of ``ts`` as a ``yyyymmdd`` integer; NULL for a NULL time."""
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday, false otherwise, NULL for a NULL time."""
    return F.dayofweek(ts).isin(1, 7)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Date, hour, day of month, month, year and weekday (1 = Sunday) of ``ts``."""
    return {
        "full_date": F.to_date(ts),
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "dow": F.dayofweek(ts),
    }


def epoch_millis_floor(ts: Column) -> Column:
    """Epoch milliseconds of ``ts`` floored to a whole second (the fact's time_stamp)."""
    return F.unix_seconds(ts) * F.lit(1000)


def local_time_offset(local_time: Column, event_time: Column) -> Column:
    """Client UTC offset in minutes, rounded to a multiple of 15 (halves away from zero).

    ``local_time`` must be exactly ``yyyy-MM-dd HH:mm:ss``; it is read as a UTC wall
    clock and compared with ``event_time`` truncated to the second.
    """
    wall = F.when(local_time.rlike(LOCAL_TIME_TEXT),
                  F.try_to_timestamp(local_time, F.lit("yyyy-MM-dd HH:mm:ss")))
    seconds = F.unix_seconds(wall) - F.unix_seconds(event_time)
    return (F.round(seconds / F.lit(900.0)) * F.lit(15)).cast("int")
