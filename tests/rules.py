"""Plain-Python statements of the rules, used as brute-force references in tests."""

import json
import re

_WS = "[ \t\n\r\f\x0b]"
_INT = re.compile(rf"^{_WS}*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*){_WS}*$")
_M = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & _M


def _mix_k1(k):
    k = (k * 0xCC9E2D51) & _M
    k = _rotl(k, 15)
    return (k * 0x1B873593) & _M


def _mix_h1(h, k):
    h ^= k
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & _M


def spark_hash(text):
    """Spark's ``hash`` of one string: Murmur3 x86_32, seed 42, tail bytes as sign-extended words."""
    if text is None:
        return 42
    data = text.encode("utf-8")
    h = 42
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        h = _mix_h1(h, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[n:]:
        h = _mix_h1(h, _mix_k1((b - 256 if b >= 128 else b) & _M))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def positive_hash(text):
    h = spark_hash(text)
    return h if h == -(1 << 31) else abs(h)


def surrogate_key(text):
    if text is not None:
        m = _INT.match(text)
        if m:
            value = int((m.group(1) or "") + "0" + (m.group(2) or ""))
            if -(1 << 31) <= value < (1 << 31):
                return value
    return positive_hash(text)


def _reject_constant(name):
    raise ValueError(name)


def rejection_reason(value):
    if value is None:
        return "null_payload"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        parsed = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "invalid_json"
    return "json_null" if parsed is None else None


def is_object(value):
    return rejection_reason(value) is None and isinstance(json.loads(value.decode("utf-8")), dict)


def blank(text):
    return text is None or re.fullmatch(r"[ \t\n\x0b\f\r]*", text) is not None
