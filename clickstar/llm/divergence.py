"""How far the sources of a language diverge in the terms they use.

The vocabulary of a language holds the terms found in several of its documents.  It is
sorted and cut into ranges of bounded size, each of which becomes a minimal acyclic
transducer: an automaton that accepts the range's terms and sums up their place in
byte order.  The texts' terms then run through the transducers, which recount them
per source and name them by that place, so ties are broken without comparing strings.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.common import ready, stored

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000  # shares are whole billionths
RANGE_TERMS = 20_000  # terms of one transducer, about
TALLY_BYTES = 32_000_000  # text that is counted at once
LANE_INPUTS = 8  # input partitions for each range, above which its rows are dealt to several tasks


class Transducer:
    """Minimal acyclic automaton over distinct byte strings given in order; it maps each to its place."""

    def __init__(self, terms: list[bytes]):
        self.arcs: list[dict[int, tuple[int, int]]] = []  # byte: (next state, terms passed over)
        self.accepts: list[bool] = []
        self._below: list[int] = []
        self._known: dict[tuple, int] = {}
        path, last = [(False, [])], b""
        for term in terms:
            shared, most = 0, min(len(last), len(term))
            while shared < most and last[shared] == term[shared]:
                shared += 1
            self._settle(path, last, shared)
            path += [(i == len(term), []) for i in range(shared + 1, len(term) + 1)]
            last = term
        self._settle(path, last, 0)
        self.start = self._state(*path[0])

    def _settle(self, path: list, last: bytes, depth: int) -> None:
        """States below ``depth`` get no more arcs, so equal ones become one."""
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    def _state(self, accepts: bool, arcs: list) -> int:
        key = (accepts, *arcs)
        if key not in self._known:
            steps, passed = {}, int(accepts)
            for byte, state in arcs:
                steps[byte] = (state, passed)
                passed += self._below[state]
            self._known[key] = len(self.arcs)
            self.arcs.append(steps)
            self.accepts.append(accepts)
            self._below.append(passed)
        return self._known[key]

    def place(self, term: bytes) -> int:
        """Place of ``term`` in the order of all terms, or -1."""
        state, place, arcs = self.start, 0, self.arcs
        for byte in term:
            step = arcs[state].get(byte)
            if step is None:
                return -1
            state, passed = step
            place += passed
        return place if self.accepts[state] else -1


def _terms(texts):
    """(row of each term, its number, the distinct terms) of an Arrow string array without nulls.

    A term is a run of ASCII letters, lower-cased, and characters beyond ASCII.
    """
    import numpy as np
    import pyarrow as pa
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    lower[:65] = lower[91:97] = lower[123:128] = 0
    size = int(bounds[-1] - bounds[0])
    signs = lower[np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]] if size else np.zeros(0, np.uint8)
    inside = signs > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = (bounds[:-1] - bounds[0])[np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    row = (np.searchsorted(bounds - bounds[0], at, side="right") - 1).astype(np.int32)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    places = np.concatenate([[0], np.cumsum(np.flatnonzero(stops) + 1 - at)]).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(places), pa.py_buffer(signs[inside])])
    coded = found.dictionary_encode()
    return row, coded.indices.to_numpy(), coded.dictionary


def _distinct(keys):
    """Distinct numbers and how often each occurs; ``keys`` is sorted in place, as copies would take much memory."""
    import numpy as np
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    return keys[first], np.diff(np.append(first, len(keys)))


def _portions(batches: Iterator) -> Iterator:
    """Batches cut so that each portion holds about ``TALLY_BYTES`` of text at most."""
    import numpy as np
    for batch in batches:
        sizes = np.cumsum(np.diff(np.frombuffer(batch.column("text").buffers()[1], np.int32)
                                  [batch.column("text").offset:][:batch.num_rows + 1]), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + TALLY_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _document_counts(batches: Iterator) -> Iterator:
    """(lang, term, docs): documents of the portion that hold the term."""
    import numpy as np
    import pyarrow as pa
    for part in _portions(batches):
        row, term, terms = _terms(part.column("text"))
        lang = part.column("lang").dictionary_encode()
        once, _ = _distinct(row * np.int64(max(len(terms), 1)) + term)
        row, term = np.divmod(once, max(len(terms), 1))
        pairs, docs = np.unique(lang.indices.to_numpy()[row] * np.int64(max(len(terms), 1)) + term, return_counts=True)
        of, term = np.divmod(pairs, max(len(terms), 1))
        yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(of)), terms.take(pa.array(term)),
                                          pa.array(docs, pa.int64())], ["lang", "term", "docs"])


def _range_counts(ends: list[tuple[bytes, bytes]]):
    """Function giving (part, lang, source, term, n): occurrences in the portion, and the term's range."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        for part in _portions(batches):
            row, term, terms = _terms(part.column("text"))
            lang, source = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
            most = max(len(terms), 1)
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            pairs, n = _distinct(group[row] * most + term)
            group, term = np.divmod(pairs, most)
            of, source_of = np.divmod(group, max(len(source.dictionary), 1))
            parts = np.zeros(len(pairs), np.int32)
            if len(ends) > 1:
                words = [w.encode() for w in terms.to_pylist()]
                for i, name in enumerate(lang.dictionary.to_pylist()):
                    mine = of == i
                    seen, where = np.unique(term[mine], return_inverse=True)
                    found = [max(bisect_right(ends, (name.encode(), words[t])) - 1, 0) for t in seen.tolist()]
                    parts[mine] = np.array(found, np.int32)[where]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts), lang.dictionary.take(pa.array(of)), source.dictionary.take(pa.array(source_of)),
                 terms.take(pa.array(term)), pa.array(n, pa.int64())], ["part", "lang", "source", "term", "n"])
    return run


def _recounted(bases: list[int], lanes: int):
    """Function that turns terms into places by the transducer of their range.

    The rows of a range come together, its vocabulary (n is NULL) first.
    """
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        part, machines, learnt = None, {}, {}
        for batch in batches:
            out = []
            parts = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if parts[a] != part:
                    part, machines, learnt = int(parts[a]), {}, {}
                piece = batch.slice(a, b - a)
                known = piece.column("n").null_count
                for lang, term in zip(piece.column("lang")[:known].to_pylist(), piece.column("term")[:known].to_pylist()):
                    learnt.setdefault(lang, []).append(term.encode())
                piece = piece.slice(known)
                if not piece.num_rows:
                    continue
                if learnt:
                    base = bases[part // lanes]
                    for lang in sorted(learnt, key=str.encode):
                        machines[lang] = (base, Transducer(sorted(learnt[lang])))
                        base += len(learnt[lang])
                    learnt = {}
                lang, term = piece.column("lang").dictionary_encode(), piece.column("term").dictionary_encode()
                of, at = lang.indices.to_numpy(), term.indices.to_numpy()
                words, place = [w.encode() for w in term.dictionary.to_pylist()], np.full(piece.num_rows, -1, np.int64)
                for i, name in enumerate(lang.dictionary.to_pylist()):
                    if name in machines:
                        base, machine = machines[name]
                        mine = np.flatnonzero(of == i)
                        seen, where = np.unique(at[mine], return_inverse=True)
                        found = np.array([machine.place(words[t]) for t in seen.tolist()], np.int64)
                        place[mine] = np.where(found < 0, -1, found + base)[where]
                kept = pa.array(place >= 0)
                out.append(pa.RecordBatch.from_arrays([piece.column("lang"), piece.column("source"), pa.array(place),
                                                       piece.column("n")], ["lang", "source", "place", "n"]).filter(kept))
            yield from out
    return run


def vocabulary(texts: DataFrame, least: int = LEAST_DOCUMENTS, range_terms: int = RANGE_TERMS) -> DataFrame:
    """(part, lang, term) of the terms in at least ``least`` documents of their language, in byte order by part."""
    found = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least)
                  .select("lang", "term"), "terms")
    parts = max(1, -(-kept.count() // range_terms))
    return stored(kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
                  .select(F.spark_partition_id().alias("part"), "lang", "term"), "vocabulary")


def recount(texts: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences (lang, source, place, n) of the vocabulary's terms, and (place, term)."""
    ranges = (terms.groupBy("part").agg(F.min(F.struct("lang", "term")).alias("first"), F.count(F.lit(1)).alias("n"))
              .orderBy("part").collect())
    ends = [(r["first"]["lang"].encode(), r["first"]["term"].encode()) for r in ranges]
    bases = [sum(r["n"] for r in ranges[:i]) for i in range(len(ranges))]
    numbers = {r["part"]: i for i, r in enumerate(ranges)}
    number = F.element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), F.col("part")) if numbers else F.lit(0)
    numbered = terms.withColumn("part", number)
    # Each input partition has rows for every range, so the tasks of a range grow in number with the input.
    lanes = max(1, -(-texts.rdd.getNumPartitions() // (LANE_INPUTS * max(len(ranges), 1))))
    found = texts.mapInArrow(_range_counts(ends), "part int, lang string, source string, term string, n long")
    found = found.withColumn("part", (F.col("part") * lanes + F.pmod(F.xxhash64("source", "term"), F.lit(lanes))).cast("int"))
    every = F.explode(F.sequence(F.col("part") * lanes, F.col("part") * lanes + lanes - 1)).alias("part")
    rows = found.unionByName(numbered.select(every, "lang", F.lit("").alias("source"), "term", F.lit(None).cast("long").alias("n")))
    counted = (rows.repartition(max(len(ranges), 1) * lanes, "part")
               .sortWithinPartitions(F.col("part") * 2 + F.col("n").isNotNull().cast("int"))
               .mapInArrow(_recounted(bases, lanes), "lang string, source string, place long, n long")
               .groupBy("lang", "source", "place").agg(F.sum("n").alias("n")))
    in_part = Window.partitionBy("part").orderBy("lang", "term")
    base = F.element_at(F.array(*map(F.lit, bases or [0])), F.col("part") + 1)
    places = numbered.select((base + F.row_number().over(in_part) - 1).cast("long").alias("place"), "term")
    return stored(counted, "recount"), places


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of ``n`` in whole billionths; NULL without terms.

    Divided in two steps, which is exact for up to 9e13 occurrences.
    """
    of, first, then = F.nullif(total + terms, F.lit(0)), F.lit(10_000), F.lit(SCALE // 10_000)
    return F.when(terms > 0, _whole((n + 1) * first, of) * then + _whole((n + 1) * first % of * then, of) + 1)


def gap(p: Column, q: Column) -> Column:
    """Squared distance of two shares over the second, rounded down."""
    return _whole((p - q) * (p - q), q)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language, summed over the whole vocabulary.

    Most terms are missing in one of two sources.  Their share there is the same for all,
    so they are summed from how many terms a source holds how often; only terms that both
    hold are looked at one by one.
    """
    zero, p, q, p0, q0 = F.lit(0).cast("long"), F.col("a.p"), F.col("b.p"), F.col("a.none"), F.col("b.none")
    mine = groups.select("lang", F.col("group").alias("one"), "source", "none", "terms")
    other = groups.select("lang", F.col("group").alias("two"), F.col("source").alias("item"), F.col("none").alias("q0"))
    often = shares.groupBy(F.col("group").alias("one"), "p").agg(F.count(F.lit(1)).alias("k"))
    alone = (often.join(mine, "one").join(other, "lang").filter("one != two").groupBy("one", "two")
             .agg(F.sum(F.col("k") * gap(F.col("p"), F.col("q0"))).alias("mine"),
                  F.sum(F.col("k") * gap(F.col("q0"), F.col("p"))).alias("theirs"), F.sum("k").alias("held")))
    reverse = alone.select(F.col("two").alias("one"), F.col("one").alias("two"), "theirs", F.col("held").alias("held_there"))
    both = (shares.alias("a").join(shares.alias("b"), (F.col("a.place") == F.col("b.place")) & (F.col("a.group") < F.col("b.group")))
            .groupBy(F.col("a.group").alias("one"), F.col("b.group").alias("two"))
            .agg(F.sum(gap(p, q) - gap(p, q0) - gap(p0, q)).alias("extra"),
                 F.sum(gap(q, p) - gap(q, p0) - gap(q0, p)).alias("back"), F.count(F.lit(1)).alias("shared")))
    both = both.select("one", "two", F.explode(F.array(
        F.struct(F.col("one").alias("x"), F.col("two").alias("y"), "extra", "shared"),
        F.struct(F.col("two").alias("x"), F.col("one").alias("y"), F.col("back").alias("extra"), "shared"))).alias("r"))
    both = both.select(F.col("r.x").alias("one"), F.col("r.y").alias("two"), "r.extra", "r.shared")
    rest = F.col("terms") - F.coalesce("held", zero) - F.coalesce("held_there", zero) + F.coalesce("shared", zero)
    value = (F.coalesce("mine", zero) + F.coalesce("theirs", zero) + F.coalesce("extra", zero)
             + F.coalesce(rest * gap(F.col("none"), F.col("q0")), zero))
    pair = ["one", "two"]
    return (mine.join(other, "lang").filter("one != two").join(alone.drop("theirs"), pair, "left")
            .join(reverse, pair, "left").join(both, pair, "left").select("lang", "source", "item", value.alias("value")))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      range_terms: int = RANGE_TERMS) -> DataFrame:
    """Ranked differences between the sources of each language, in exact whole numbers.

    Part ``pair`` ranks the other sources of the language by their distance over the
    whole vocabulary; part ``term`` ranks the terms that a source uses more often than its
    language does, the first ``top`` of them.  Ties go by byte order.  NULL text, lang
    and source count as empty; repeated rows are documents of their own; a language without
    vocabulary gives pairs of value 0; an empty table gives an empty result; other
    columns are ignored.

    Returns lang, source, part, item, value, rank.
    """
    ready(docs.sparkSession)
    empty = F.lit("")
    texts = docs.select(*[F.coalesce(c, empty).alias(c) for c in ("lang", "source", "text")])
    terms = vocabulary(texts, least, range_terms)
    counts, places = recount(texts, terms)
    zero, of_lang = F.lit(0).cast("long"), Window.partitionBy("lang")
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
              .select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("terms", zero).alias("terms"))
              .withColumn("all", F.sum("total").over(of_lang)).withColumn("none", share(zero, F.col("total"), F.col("terms")))
              .withColumn("group", F.monotonically_increasing_id()))
    groups = stored(groups, "groups")
    shares = stored(counts.join(groups, ["lang", "source"]).select(
        "group", "place", "n", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), "none"), "shares")

    p, q, of_group = F.col("p"), F.col("q"), Window.partitionBy("group")
    usual = shares.groupBy("place").agg(F.sum("n").alias("everywhere"))
    marked = (shares.select("group", "place", "p").join(usual, "place").join(groups.select("group", "all", "terms"), "group")
              .withColumn("q", share(F.col("everywhere"), F.col("all"), F.col("terms")))
              .filter(p > q).select("group", "place", gap(p, q).alias("value")))
    ranked = (marked.withColumn("rank", F.row_number().over(of_group.orderBy(F.desc("value"), "place")))
              .filter(F.col("rank") <= top))
    by_term = (ranked.join(places, "place").join(groups.select("group", "lang", "source"), "group")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
    by_pair = _pairs(groups, shares).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value",
        F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank"))
    return by_pair.unionByName(by_term)
