"""IP addresses as bits, so that spelling does not matter and a network is a common beginning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _joined(parts: Column, base: int, width: int) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.lpad(F.conv(p, base, 2), width, "0")), "")


def _groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":", -1))


def _ipv6_bits(text: Column) -> Column:
    halves = F.split(text, "::", -1)
    left, right = _groups(F.get(halves, F.lit(0))), F.coalesce(_groups(F.get(halves, F.lit(1))), F.array().cast("array<string>"))
    given, short = F.size(left) + F.size(right), F.size(halves) == 2
    complete = F.when(short, given <= 7).otherwise((F.size(halves) == 1) & (given == 8))
    valid = complete & F.forall(F.concat(left, right), lambda g: g.rlike(r"\A[0-9A-Fa-f]{1,4}\z"))
    return F.when(valid, _joined(F.concat(left, F.array_repeat(F.lit("0"), F.greatest(8 - given, F.lit(0))), right), 16, 16))


def address_bits(text: Column) -> Column:
    """``4:`` or ``6:`` and the 32 or 128 bits of an address as text; NULL if it is none.

    IPv6 may be shortened by ``::`` and end in an IPv4 address.  White space and leading
    zeros in IPv4 numbers are not valid.
    """
    octets = F.split(F.regexp_extract(text, rf"({_IPV4})\z", 1), r"\.")
    pair = [F.lower(F.conv(_joined(F.slice(octets, at, 2), 10, 8), 2, 16)) for at in (1, 3)]
    hexed = F.when(text.rlike(rf":{_IPV4}\z"), F.concat(F.regexp_extract(text, rf"\A(.*:){_IPV4}\z", 1), pair[0], F.lit(":"), pair[1])).otherwise(text)
    return (F.when(text.rlike(rf"\A{_IPV4}\z"), F.concat(F.lit("4:"), _joined(F.split(text, r"\."), 10, 8)))
            .when(text.contains(":"), F.concat(F.lit("6:"), _ipv6_bits(hexed))))


def network_prefix(network: Column) -> Column:
    """The beginning that ``address_bits`` of all addresses of an ``address/length`` network share; NULL if it is none."""
    bits = address_bits(F.regexp_extract(network, r"\A([^/]*)/[0-9]{1,3}\z", 1))
    length = F.regexp_extract(network, r"/([0-9]{1,3})\z", 1).try_cast("int")
    return F.when(length <= F.length(bits) - 2, F.substring(bits, F.lit(1), length + 2))
