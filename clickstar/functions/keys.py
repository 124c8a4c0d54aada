"""Surrogate keys and view ids.

A dimension key is the integer an id spells, else the absolute value of Spark's
32-bit Murmur3 ``hash`` (seed 42) of the id text.  The integer parse is the lenient
one of a non-ANSI cast (white space trimmed, fraction dropped, overflow rejected),
written out so that the key is the same whatever ``spark.sql.ansi.enabled`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a non-ANSI integer cast trims: space, \t, \n, \r, \f and \v (0x0B).
_WS = r"[ \t\n\r\f\x0B]"
# Optional sign, then digits with an optional fraction, or a bare fraction.
INTEGER_TEXT = rf"^{_WS}*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*){_WS}*$"

_MIN_INT = -2147483648


def lenient_int(text: Column) -> Column:
    """The 32-bit integer ``text`` spells, as a non-ANSI cast reads it; else NULL.

    ``' 12 '`` and ``'12.7'`` give 12, ``'+7'`` and ``'007'`` give 7, ``'.5'`` gives 0,
    ``'1e3'``, ``'abc'`` and ``'2147483648'`` give NULL.
    """
    sign = F.regexp_extract(text, INTEGER_TEXT, 1)
    digits = F.regexp_extract(text, INTEGER_TEXT, 2)
    return F.when(text.rlike(INTEGER_TEXT), F.concat(sign, F.lit("0"), digits).try_cast("int"))


def positive_hash(text: Column) -> Column:
    """Absolute value of Spark's Murmur3 hash; the minimum int passes through unchanged."""
    h = F.hash(text)
    return F.when(h == F.lit(_MIN_INT), h).otherwise(F.abs(h))


def surrogate_key(text: Column, null_preserving: bool = False) -> Column:
    """Integer dimension key of an id text.

    By default a NULL id hashes to the seed, 42, and so shares its key with the id
    ``'42'``; with ``null_preserving`` a NULL id keeps a NULL key instead.
    """
    key = F.coalesce(lenient_int(text), positive_hash(text))
    if null_preserving:
        key = F.when(text.isNotNull(), key)
    return key


def view_id_source(original_id: Column, ip: Column, event_time: Column) -> Column:
    """Text a view id is hashed from: the event's id, else ``ip-event_time``.

    NULL parts are skipped, so an event with neither gives the empty text.  The
    time is rendered as Spark casts a timestamp to text (trailing zeros of the
    fraction dropped) in the session time zone, which jobs set to UTC.
    """
    return F.coalesce(original_id, F.concat_ws("-", ip, event_time.cast("string")))


def view_id(original_id: Column, ip: Column, event_time: Column, wide: bool = False) -> Column:
    """31-bit view id of an event; numeric ids are hashed too, never parsed.

    About n^2 / 2^32 pairs of n events share a 31-bit id.  ``wide=True`` gives a
    64-bit ``xxhash64`` id instead, for tables that need ids that rarely clash.
    """
    source = view_id_source(original_id, ip, event_time)
    return F.xxhash64(source) if wide else positive_hash(source)
