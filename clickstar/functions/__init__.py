"""Column-level functions: keys, times, payload codecs, user-agent rules and URLs.

Every function maps Columns to a Column built from Spark's own expressions, so it
stays inside whole-stage code generation and works with ANSI mode on or off.
"""

from clickstar.functions.agents import browser_family, device_type, is_bot, operating_system
from clickstar.functions.keys import lenient_int, surrogate_key, view_id, view_id_source
from clickstar.functions.payload import (
    decode_payload,
    encode_payload,
    is_json_object,
    options_to_json,
    rejection_reason,
)
from clickstar.functions.time import (
    calendar_parts,
    date_key,
    epoch_millis_floor,
    epoch_to_timestamp,
    is_weekend,
    local_time_offset,
)
from clickstar.functions.urls import page_of, url_host

__all__ = [
    "browser_family", "calendar_parts", "date_key", "decode_payload", "device_type",
    "encode_payload", "epoch_millis_floor", "epoch_to_timestamp", "is_bot", "is_json_object",
    "is_weekend", "lenient_int", "local_time_offset", "operating_system", "options_to_json",
    "page_of", "rejection_reason", "surrogate_key", "url_host", "view_id", "view_id_source",
]
