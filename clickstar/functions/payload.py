"""Message payload codecs: decoding, strict-JSON validation and outbound encoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reasons a message is rejected, in the order they are tested.
NULL_PAYLOAD = "null_payload"
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
JSON_NULL = "json_null"
REJECTION_REASONS = [NULL_PAYLOAD, INVALID_UTF8, INVALID_JSON, JSON_NULL]

# JSON white space around a value.
_WS = r"[ \t\n\r]*"
_NULL_VALUE = rf"^{_WS}null{_WS}\z"
_OBJECT_START = rf"^{_WS}\{{"


def decode_payload(value: Column) -> Column:
    """Value bytes as text, byte for byte: no re-encoding, NULL stays NULL."""
    return value.cast("string")


def is_strict_json(text: Column) -> Column:
    """Whether a text is exactly one strict JSON value.

    ``try_parse_json`` stops after the first value.  As the only element of an array
    and as the only field of an object, a text parses both times just if nothing
    follows its value: what one bracket lets pass, the other does not.
    """
    return (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())


def rejection_reason(value: Column) -> Column:
    """Why a message value is unusable, or NULL when it is one strict JSON value.

    Checked in order: NULL value, invalid UTF-8, not strict JSON (empty,
    truncated, single-quoted, bare NaN, trailing text), the JSON value ``null``.
    Any other JSON value is accepted; there is no schema check.  The payload is
    parsed once: the ``null`` test reads the text, not the parsed value.
    """
    text = value.cast("string")
    return (F.when(value.isNull(), F.lit(NULL_PAYLOAD))
            .when(~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
            .when(~is_strict_json(text), F.lit(INVALID_JSON))
            .when(text.rlike(_NULL_VALUE), F.lit(JSON_NULL)))


def mark_rejections(df: DataFrame, value: str = "value", reason: str = "reason") -> DataFrame:
    """``df`` with the rejection ``reason`` of its ``value`` column."""
    return df.withColumn(reason, rejection_reason(F.col(value)))


def is_json_object(value: Column) -> Column:
    """True when an accepted value's JSON is an object (it starts with a brace)."""
    return value.cast("string").rlike(_OBJECT_START)


def options_to_json(option: Column) -> Column:
    """Option array as compact JSON; NULL struct fields omitted, NULL array NULL."""
    return F.to_json(option)


def encode_payload(col: Column, data_type: T.DataType) -> Column:
    """Outbound message bytes for a column of the given type.

    Binary passes through, text becomes UTF-8, anything else UTF-8 JSON.  Bare
    numbers and booleans, which ``to_json`` does not take, are written through a
    one-element array; NaN and infinities have no JSON form and give NULL.
    """
    if isinstance(data_type, T.BinaryType):
        return col
    if isinstance(data_type, T.StringType):
        return F.encode(col, "UTF-8")
    if isinstance(data_type, (T.StructType, T.ArrayType, T.MapType)):
        return F.encode(F.to_json(col, {"ignoreNullFields": "false"}), "UTF-8")
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        col = F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
    wrapped = F.to_json(F.array(col))
    return F.encode(F.when(col.isNotNull(), F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))), "UTF-8")
