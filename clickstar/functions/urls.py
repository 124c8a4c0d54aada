"""URL parts used by the traffic reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECT = "(direct)"
UNPARSED = "(unparsed)"


def url_host(url: Column) -> Column:
    """Lower-cased host: the text between ``://`` and the next ``/``, ``?``, ``#`` or ``:``.

    Empty when the URL has no ``://``; NULL for a NULL URL.
    """
    return F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))


def referrer_host(url: Column) -> Column:
    """Referring host, ``(direct)`` without a referrer, ``(unparsed)`` without a host."""
    host = url_host(url)
    return (F.when(url.isNull(), F.lit(DIRECT))
            .when(host == "", F.lit(UNPARSED))
            .otherwise(host))


def page_of(url: Column) -> Column:
    """The URL without its query and fragment."""
    return F.regexp_replace(url, r"[?#].*$", "")
