"""Removal of long byte strings that occur more than once in a corpus.

The texts are parsed into phrases: a rolling hash triggers a phrase start, and the
triggers depend only on nearby bytes, so a repeated string is parsed alike wherever
it stands.  A suffix array would put suffixes with a common beginning next to each
other.  Only beginnings of one length matter here, so suffixes are grouped by
fingerprints of their beginnings instead of being ranked in full, which shuffles
one small row per phrase and no text.

Every string of ``length`` bytes owns one phrase start among its first ``WINDOW``
bytes: the one with the least hash.  The strings that own a phrase start lie side by
side, so they are judged together, by two fingerprints:

- ``inside``, the bytes that all of them share: if these are unique, so are they;
- ``whole``, the bytes that they cover together: if these recur, so do they all.

Where neither decides, one member of each group of equal ``whole`` is cut into finer
groups and judged again, in the end string by string.

Text that repeats itself, such as a ruled line, gives equal groups in a row.  These are
passed on as one group with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import ready, stored, text_or_empty

LENGTH = 400
WINDOW = 128  # a power of two
GRAM = 16
CHUNK = 1 << 20
BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
GROUPS = (WINDOW, 16, 1)  # strings judged together, from coarse to fine
SPANS = "array<struct<start:long,end:long>>"


@lru_cache(maxsize=None)
def _powers(base: int, size: int = CHUNK + 4096):
    """Powers of ``base`` and of its inverse modulo 2^64, and a random value per byte."""
    import numpy as np
    both = np.ones((2, size), dtype=np.uint64)
    both[0, 1:], both[1, 1:] = base, pow(base, -1, 1 << 64)
    values = np.random.default_rng(base & 0xFFFF).integers(1, 1 << 63, 256, dtype=np.uint64)
    return (*np.cumprod(both, axis=1, dtype=np.uint64), values)


class Fingerprints:
    """Hashes of all substrings of at most a chunk: polynomials modulo 2^64 over random byte values."""

    def __init__(self, data, base: int = BASE):
        import numpy as np
        powers, self.back, values = _powers(base)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def at(self, starts, length: int):
        import numpy as np
        h = (self.sums[starts + length] - self.sums[starts]) * self.back[starts]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def chunks(data: bytes, length: int) -> Iterator:
    """(offset, bytes, number of strings that start here) of a text, in bounded memory."""
    import numpy as np
    whole = np.frombuffer(data, dtype=np.uint8)
    for at in range(0, len(data) - length + 1, CHUNK):
        yield at, whole[at:at + CHUNK + length + WINDOW], min(CHUNK, len(data) - length + 1 - at)


def phrase_starts(prints: Fingerprints, strings: int):
    """For each string start the phrase start it owns: the first least hash of WINDOW positions."""
    import numpy as np
    where = np.arange(strings + WINDOW - 1, dtype=np.int64)
    least = (prints.at(where, GRAM) >> np.uint64(32)).astype(np.uint32)
    where = where.astype(np.int32)
    step = 1
    while step < WINDOW:
        later = least[step:] < least[:-step]
        where = np.where(later, where[step:], where[:-step])
        least = np.minimum(least[step:], least[:-step])
        step *= 2
    return where.astype(np.int64)


def judged_together(part, prints: Fingerprints, begin, owned, length: int, most: int):
    """Groups of up to ``most`` neighbouring strings with one phrase start, and their fingerprints.

    ``begin`` are the string starts in order, ``owned`` their phrase starts.
    Returns inside, whole, owned, first and last start of each group, and how many equal
    groups lie side by side from there on.
    """
    import numpy as np
    block = (owned - begin) // most
    new = np.flatnonzero((np.diff(owned) != 0) | (np.diff(block) != 0) | (np.diff(begin) != 1)) + 1
    head, tail = np.concatenate([[0], new]), np.concatenate([new, [len(begin)]]) - 1
    first, last, owned, block = begin[head], begin[tail], owned[head], block[head]
    inside = prints.at(owned - block * most, length - most + 1) + block.astype(np.uint64)
    place = ((owned - first) * 1024 + last - first).astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    whole = Fingerprints(part, OTHER_BASE).at(first, last - first + length) ^ place
    same = (inside[1:] == inside[:-1]) & (whole[1:] == whole[:-1]) & (first[1:] == last[:-1] + 1)
    head = np.concatenate([[0], np.flatnonzero(~same) + 1])
    times = np.diff(np.append(head, len(first)))
    return inside.view(np.int64)[head], whole.view(np.int64)[head], owned[head], first[head], last[head], times


def covered_by(spans: list, size: int):
    """Boolean per byte: whether one of the (start, end) spans covers it."""
    import numpy as np
    spans = np.asarray(spans, dtype=np.int64).reshape(-1, 2)
    spans = spans[spans[:, 1] <= size]
    edges = np.zeros(size + 1, dtype=np.int32)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def _per_row(frame: DataFrame, rows_of, schema: str) -> DataFrame:
    """``frame`` mapped by ``rows_of(*row)``, which returns one numpy column or list per field of ``schema``."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            done = [c for c in (rows_of(*row) for row in zip(*(x.to_pylist() for x in batch.columns)))
                    if c is not None]
            # Many short columns in one batch, or one long text in its own.
            held, size = [], 0
            for columns in [*done, None]:
                if columns is not None:
                    held.append(columns)
                    size += len(columns[0])
                if held and (columns is None or size > 200_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*held)], names)
                    held, size = [], 0

    names = [x.split()[0] for x in schema.split(", ")]
    return frame.mapInArrow(run, schema)


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without the bytes that a repeated string covers.

    A string is repeated if its ``length`` UTF-8 bytes also start anywhere else, in
    the same or another text; overlaps count and strings never cross texts.  All
    strings are judged on the input.  A NULL text counts as empty; repeated rows
    are texts of their own and so repeat each other; columns besides ``doc_id`` and
    ``text`` are ignored; an empty table gives an empty result.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed spans.
    """
    import numpy as np
    ready(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Rows that share an id but not a text must not mix.
    texts = texts.withColumn("row_id", F.xxhash64("doc_id", "text"))
    columns = "inside long, whole long, row_id long, owned long, first long, last long, times long"

    def judge(most: int):
        """Fingerprints of a text's groups of strings, of all or of those in ``ranges``."""
        def groups(row_id: int, text: str, ranges: list | None = None):
            found = []
            if ranges is not None:
                ranges = np.asarray([[r["first"], r["last"], r["owned"]] for r in ranges])
                ranges = ranges[np.argsort(ranges[:, 0])]
            for at, part, strings in chunks(text.encode(), length):
                prints = Fingerprints(part)
                if ranges is None:
                    begin, owned = np.arange(strings), phrase_starts(prints, strings)
                else:
                    here = ranges[(ranges[:, 0] >= at) & (ranges[:, 0] < at + strings)] - at
                    if not len(here):
                        continue
                    sizes = here[:, 1] - here[:, 0] + 1
                    skipped = np.cumsum(sizes) - sizes
                    begin = np.arange(sizes.sum()) + np.repeat(here[:, 0] - skipped, sizes)
                    owned = np.repeat(here[:, 2], sizes)
                inside, whole, *places, times = judged_together(part, prints, begin, owned, length, most)
                found.append((inside, whole, np.full(len(inside), row_id), *(x + at for x in places), times))
            return tuple(map(np.concatenate, zip(*found))) if found else None
        return groups

    rows = texts.filter(F.octet_length("text") >= length).select("row_id", "text")
    repeated, suspects = None, None
    for most in GROUPS:
        judged = stored(_per_row(rows, judge(most), columns), "judged")
        # What the joins look up is stored first: Spark splits a key with very many rows
        # only where both sides of a join come straight from a shuffle.
        often = stored(judged.groupBy("inside").agg(F.sum("times").alias("n")).filter("n > 1").select("inside"), "often")
        live = stored(judged.join(often, "inside", "left_semi"), "live")
        kinds = stored(live.groupBy("inside", "whole").agg(
            F.sum("times").alias("n"), F.min(F.struct("row_id", "owned", "first", "last")).alias("one")), "kinds")
        strings = F.col("times") * (F.col("last") - F.col("first") + 1)
        sure = live.join(kinds.filter("n > 1"), ["inside", "whole"], "left_semi").select("row_id", F.struct(
            F.col("first").alias("start"), (F.col("first") + strings - 1 + length).alias("end")).alias("span"))
        repeated = sure if repeated is None else repeated.unionByName(sure)
        if suspects is None:
            suspects = stored(texts.select("row_id", "text").join(live.select("row_id").distinct(), "row_id"), "suspects")
        if most > 1:
            unsure = stored(kinds.filter("n = 1").select("inside").distinct(), "unsure")
            open_ = kinds.join(unsure, "inside", "left_semi").select("one.*")
            ranges = open_.groupBy("row_id").agg(F.collect_list(F.struct("owned", "first", "last")).alias("ranges"))
            rows = suspects.join(ranges, "row_id").select("row_id", "text", "ranges")
    spans_of = repeated.groupBy(F.col("row_id").alias("_row")).agg(F.collect_list("span").alias("found"))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            out = []
            for row_id, found, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                gone = covered_by([(x["start"], x["end"]) for x in found], len(data))
                turns = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                spans = [{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2])]
                out.append((row_id, int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            if out:
                columns = list(zip(*out))
                kinds = [pa.int64(), pa.int64(),
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["_row", "removed", "spans", "sha"])

    results = (suspects.join(spans_of, F.col("row_id") == F.col("_row"))
               .select("row_id", "found", "text").mapInArrow(cut, f"_row long, removed long, spans {SPANS}, sha string")
               .dropDuplicates(["_row"]))
    whole = texts.select("doc_id", "row_id", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2(F.encode("text", "UTF-8"), 256).alias("all_sha"))
    spans = F.coalesce("spans", F.array().cast(SPANS))
    return (whole.join(results, F.col("row_id") == F.col("_row"), "left")
            .select("doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
                    F.size(spans).cast("long").alias("n_spans"), F.coalesce("sha", "all_sha").alias("kept_sha256"),
                    spans.alias("spans")))
