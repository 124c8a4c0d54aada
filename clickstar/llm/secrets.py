"""Secret scan: known formats, and candidate strings of high entropy.

Known formats are assignments to a password-like name, access keys and long
hexadecimal strings.  Beyond these, every long string of key characters is read
through a sliding window; a window whose characters are spread as evenly as
random ones of its class makes the string a secret, unless the allow-list knows
it as harmless.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import let, text_or_empty
from clickstar.llm.spans import match_spans, overlaps

# kind: (pattern, group that holds the secret, its least length)
FORMATS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20

# character class: (pattern of the whole string, entropy in bits of a window that random strings reach).
# Digits alone need no class: any 16 of them in a row have the known format "hex".
CLASSES = {
    "hex": (r"^[0-9A-Fa-f]+$", 2.9),
    "alphanumeric": (r"^[0-9A-Za-z]+$", 3.7),
    "base64": (r"^[A-Za-z0-9+/_=-]+$", 3.7),
}

# What words and identifiers lack: a lone capital before another one, and a capitalised part without a vowel that is no
# common abbreviation.  Strings of one case have neither.
NO_WORD = (r"(?:(?<=[a-z])[BCE-HJL-W](?=[A-Z][a-z])"
           r"|(?!(?:Bg|Btn|Cfg|Cmd|Css|Csv|Ctx|Db|Dns|Fn|Gb|Html|Https?|Js|Jdbc|Json|Jvm|Kb|Mb|Mgr|Ms|Msg|Ns|Pdf|Png|Ptr|Rdd"
           r"|Sql|Src|Ssl|Str|Svg|Tcp|Tls|Tmp|Txt|Xml)(?![a-z]))[B-DF-HJ-NP-TV-XZ][b-df-hj-np-tv-xz]+(?![a-z]))")

# Strings that look random or long but are no secrets: plain words, identifiers, paths, placeholders.
ALLOWED = (
    rf"^(?!.*{NO_WORD})[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^/?[A-Za-z0-9_-]{1,15}(/[A-Za-z0-9_-]{1,15})+/?$",
    rf"^(?!.*{NO_WORD})[A-Za-z]+([_-]+[A-Za-z]+)*[_-]*[0-9]{{1,4}}$",
    r"(?i)example|placeholder|changeme|abcdef|123456|xxxx",
)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` characters in a row.

    Keeps the window's count c of each character, and the sum of c log2 c.  As one
    character enters and another leaves, only their counts and terms change.
    """
    def term(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))

    def scan(chars: Column) -> Column:
        return let(F.array_distinct(chars), lambda kinds: let(
            F.transform(chars, lambda c: F.array_position(kinds, c).cast("int") - 1), lambda codes: slide(codes, F.size(kinds))))

    def slide(codes: Column, kinds: Column) -> Column:
        def step(a: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(-1))
            more, fewer = F.get(a["counts"], new), F.get(a["counts"], old)
            left = F.when(old >= 0, term(fewer - 1) - term(fewer)).otherwise(F.lit(0.0))
            total = F.when(new == old, a["sum"]).otherwise(a["sum"] + left + term(more + 1) - term(more))
            counts = F.transform(a["counts"], lambda c, k: c + (k == new).cast("int") - (k == old).cast("int"))
            full = math.log2(window) - total / window
            return F.struct(counts.alias("counts"), total.alias("sum"),
                            F.when(i >= window - 1, F.greatest(a["most"], full)).otherwise(a["most"]).alias("most"))
        start = F.struct(F.array_repeat(F.lit(0), kinds).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda a: a["most"])
    return F.when(F.char_length(value) >= window, let(F.split(value, ""), scan)).otherwise(F.lit(0.0))


def looks_random(value: Column) -> Column:
    """Whether a string is as mixed as a random one of its character class and not on the allow-list."""
    needed = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.values()):
        needed = F.when(F.rlike(value, F.lit(pattern)), F.lit(bits)).otherwise(needed)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.rlike(value, F.lit(pattern))
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(value) >= needed)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document as (kind, start, end), sorted by start.

    Positions are code points, ends exclusive.  ``kind`` is one of ``assign``,
    ``access``, ``hex`` and, for strings found by entropy alone, ``entropy``.  A NULL
    text has no secrets; repeated rows are scanned each; columns besides ``doc_id``
    and ``text`` are ignored; an empty table gives an empty result.

    Returns doc_id, found array<struct<start, rank, kind, end>>.
    """
    text = F.col("_text")
    kinds = [*FORMATS, "entropy"]

    def named(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
            s["end"].alias("end")))

    def long_enough(least: int):
        return lambda s: F.char_length(s["value"]) >= least

    rows = docs.select("doc_id", text_or_empty().alias("_text"))
    known = {kind: F.filter(match_spans(text, pattern, group), long_enough(least))
             for kind, (pattern, group, least) in FORMATS.items()}
    rows = rows.select("doc_id", *[spans.alias(kind) for kind, spans in known.items()],
                       F.filter(match_spans(text, CANDIDATE), lambda s: looks_random(s["value"])).alias("entropy"))
    for kind in FORMATS:
        rows = rows.withColumn("entropy", F.filter("entropy", lambda s: ~overlaps(F.col(kind), s)))
    return rows.select("doc_id", F.array_sort(F.concat(*[named(F.col(kind), kind) for kind in kinds])).alias("found"))
