"""Personal data by known formats and a skip-chain conditional random field.

Known formats are e-mail addresses, IP addresses, payment cards and phone numbers.
They also label the tokens from which the field learns what personal data looks
like.  Neighbouring tokens and, however far apart, tokens with the same digits or
letters tend to have one label.  What matches a known format is certain, so a number
that is a phone number in one place is found again where it lacks its format.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import WHITE_SPACE, ready, text_or_empty
from clickstar.llm.fields import fit_field, loopy_beliefs

TRAINING_DOCUMENTS = 2000  # documents the field is fitted on, at most
SURE = 2.2  # log-odds from which a token is reported: nine to one
NEAR = 40  # characters between neighbours of the chain
CERTAIN = 20.0  # log-odds of what matches a known format

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
NO_DIGIT = re.compile(r"[^0-9]")
DIGIT = re.compile(r"[0-9]")
BETWEEN = re.compile(r"[\x20\xa0().,/_-]{0,3}")  # what may stand between two digits of one number
NAME = re.compile(r"[A-Za-z0-9._%+-]{4,}")
GROUP = re.compile(r"[(]?[0-9][0-9()./-]*")
# Weights before training: digits, separators, '+', '@', dots, letters, plain word, constant; agreement of neighbours and
# of equals.
PRIOR = (0.0, 0.0, 1.0, 1.0, 0.0, -1.0, -8.0, -2.0, 0.2, 4.0)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all matches of the known formats, by kind, then start."""
    found, end = [], 0
    for at in (m.start() for m in re.finditer("@", text)) if "@" in text else ():
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            end = m.end()
            found.append(("email", start, end))
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NO_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return found


def marked_tokens(text: str) -> list[tuple[int, int]]:
    """Tokens with a digit or an at sign."""
    found = []
    for m in MARKED.finditer(text):
        start = m.start()
        while start and text[start - 1] not in WHITE_SPACE:
            start -= 1
        found.append((start, m.end()))
    return found


def covered_by(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a stretch of text overlaps any of ``spans``."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def covered(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i < len(ends) and starts[i] < end
    return covered


def number_repeats(text: str, known: list) -> list[tuple[int, int, int]]:
    """(start, end, index in ``known``) of further places with the digits of a known card or phone number.

    The digits may be grouped in any way; a phone number may lack its country code or
    have a zero in its place.
    """
    wanted: dict[str, int] = {}
    for k, (kind, start, end) in enumerate(known):
        if kind in ("card", "phone"):
            digits = NO_DIGIT.sub("", text[start:end])
            wanted.setdefault(digits, k)
            for code in (1, 2, 3) if kind == "phone" else ():
                if len(digits) - code >= 8:
                    wanted.setdefault("0" + digits[code:], k)
                    wanted.setdefault(digits[code:], k)
    if not wanted:
        return []
    places, covered = [m.start() for m in DIGIT.finditer(text)], covered_by([(a, b) for _, a, b in known])
    stream, sizes, found, i = "".join(text[p] for p in places), sorted(set(map(len, wanted)), reverse=True), [], 0
    while i < len(places):
        start, after = places[i], i + 1
        for size in sizes if not text[start - 1:start].isalnum() else ():
            k = wanted.get(stream[i:i + size])
            if k is None:
                continue
            run = places[i:i + size]
            end = run[-1] + 1
            if (not text[end:end + 1].isalnum() and not covered(start, end)
                    and all(BETWEEN.fullmatch(text, a + 1, b) for a, b in zip(run, run[1:]))):
                opened = text[start - 1:start] == "(" and ")" in text[start:end]
                found.append((start - opened, end, k))
                after = i + size
                break
        i = after
    return found


def name_repeats(text: str, known: list) -> list[tuple[int, int, int]]:
    """(start, end, index in ``known``) of further places with the name before the at sign of a known address."""
    names: dict[str, int] = {}
    for k, (kind, start, end) in enumerate(known):
        if kind == "email":
            names.setdefault(text[start:text.index("@", start)].strip("."), k)
    if not names:
        return []
    covered, found = covered_by([(a, b) for _, a, b in known]), []
    for m in NAME.finditer(text):
        name = m[0].rstrip(".")
        if name in names and not covered(m.start(), m.end()):
            found.append((m.start(), m.start() + len(name), names[name]))
    return found


def token_graph(text: str, known: list):
    """Nodes (start, end, source) in text order, their features, and edges (node, node, kind).

    Edges of kind 0 join neighbours, those of kind 1 equals.
    A node is a known match (source -1), a repeat of one (source: that match's node), or
    another token with a digit or an at sign (source None), a number in groups being one.
    Words that repeat nothing known could gain no evidence and are left out.
    """
    repeats = number_repeats(text, known)
    numbered = covered_by([(a, b) for a, b, _ in repeats])
    repeats += [x for x in name_repeats(text, known) if not numbered(x[0], x[1])]
    taken = covered_by([(a, b) for _, a, b in known] + [(a, b) for a, b, _ in repeats])
    others: list[tuple[int, int]] = []
    grouped = False
    for start, end in marked_tokens(text):
        if taken(start, end):
            grouped = False
            continue
        group = bool(GROUP.fullmatch(text[start:end].rstrip(".,;:!?")))
        if group and grouped and text[others[-1][1]:start] == " ":
            others[-1] = (others[-1][0], end)
        else:
            others.append((start, end))
        grouped = group and text[end - 1] not in ".,;:!?"
    nodes = sorted([(a, b, 0, -1) for _, a, b in known] + [(a, b, 1, k) for a, b, k in repeats]
                   + [(a, b, 2, -1) for a, b in others])
    at = {(a, b): n for n, (a, b, sort, _) in enumerate(nodes) if sort == 0}
    features, edges, sources, last = [], [], [], {}
    for n, (start, end, sort, k) in enumerate(nodes):
        token = text[start:end].strip(".,;:!?()[]\"'")
        digits = NO_DIGIT.sub("", token)
        letters = sum(map(str.isalpha, token))
        features.append([min(len(digits), 20) / 10, min(sum(token.count(c) for c in "-()/"), 4) / 2,
                         float("+" in text[start:end]), float("@" in token), min(token.count("."), 4) / 2,
                         min(letters, 20) / 10, float(token.isalpha()), 1.0])
        sources.append((-1, at[known[k][1:]] if sort == 1 else 0, None)[sort])
        if n and start - nodes[n - 1][1] <= NEAR:
            edges.append((n - 1, n, 0))
        if sort == 1:
            edges.append((sources[n], n, 1))
            continue
        same = digits if len(digits) >= 7 and not letters else token.lower()
        if same in last:
            edges.append((last[same], n, 1))
        last[same] = n
    return [(a, b, source) for (a, b, _, _), source in zip(nodes, sources)], features, edges


def fit_tokens(texts: list[str]):
    """Token weights and agreements, learned from the known formats in ``texts``.

    Repeats of known matches have no label: they lack the format, but may well be personal.
    """
    features, labels, edges = [], [], []
    for text in texts:
        nodes, rows, links = token_graph(text, known_spans(text))
        at = {}
        for n, ((_, _, source), row) in enumerate(zip(nodes, rows)):
            if source is None or source < 0:
                at[n] = len(labels)
                features.append(row)
                labels.append(int(source is not None))
        edges += [(at[a], at[b], k) for a, b, k in links if a in at and b in at]
    return fit_field(features, labels, edges, PRIOR) if labels else (list(PRIOR[:-2]), list(PRIOR[-2:]))


def field_spans(text: str, known: list, weights: list[float], agreements: list[float]) -> list[tuple[int, int]]:
    """What the field finds in ``text`` besides the ``known`` matches."""
    nodes, features, edges = token_graph(text, known)
    own = [CERTAIN if source == -1 else sum(w * x for w, x in zip(weights, row))
           for (_, _, source), row in zip(nodes, features)]
    beliefs = loopy_beliefs(own, [(a, b, agreements[k]) for a, b, k in edges])
    return [(a, b) for (a, b, source), belief in zip(nodes, beliefs) if source != -1 and belief > SURE]


def personal_spans(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Personal data of every document as (kind, start, end), by kind, then start.

    Positions are code points, ends exclusive; kind ``other`` is what only the field
    finds.  The field is fitted on up to ``most`` documents with digits, drawn by a
    hash of their id.  A NULL text has no personal data; repeated rows are read
    each; other columns are ignored; an empty table gives an empty result.

    Returns doc_id, found.
    """
    ready(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = (texts.select(F.col("doc_id").alias("_id"), F.xxhash64("doc_id").alias("at"))
              .orderBy("at", "_id").limit(most))
    rows = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).filter(F.rlike("text", F.lit("[0-9@]")))
    weights, agreements = fit_tokens([r["text"] for r in rows.orderBy("at", "doc_id").select("text").toLocalIterator()])

    def spans(text: str) -> list[dict]:
        if not MARKED.search(text):
            return []
        known = known_spans(text)
        more = [("other", *span) for span in field_spans(text, known, weights, agreements)]
        return [{"kind": k, "start": a, "end": b} for k, a, b in known + more]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([spans(t) for t in batch.column(1).to_pylist()], found)], ["doc_id", "found"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, found array<struct<kind:string,start:long,end:long>>")
