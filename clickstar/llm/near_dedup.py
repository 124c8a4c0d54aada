"""Near-duplicate documents by DartMinHash signatures and a banded join.

A document is a weighted set: its runs of five words and how often each occurs.
Hashed darts fall on the plane of all such runs, at the same places for every
document.  A document catches the darts within its weights; per coordinate the
earliest one is its signature, and two documents agree on a coordinate with the
probability of their weighted Jaccard similarity.  Documents that agree on a whole
band of coordinates are joined into candidate groups, within which texts are
compared in full, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import ready, stored, text_or_empty, without_repeated_rows
from clickstar.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 40, 6  # misses a pair at the least similarity once in 190,000
BLOCK_DOCUMENTS, BLOCK_CHARS = 128, 8_000_000  # a candidate group is dealt into blocks of about this size
VISITORS = 16  # blocks of documents that are compared with one block at a time
PIVOTS = 16  # documents of a large candidate group that every block of it sees
FINEST = 0  # darts earlier than 2^0 come in one batch


def _mixed(h):
    import numpy as np
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str, words: int = WORDS):
    """Hashes of all runs of ``words`` words and how often each occurs; a shorter text is one run."""
    import numpy as np
    import xxhash
    parts = text.encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    runs = np.zeros(max(0, len(parts) - size + 1) if size else 0, np.uint64)
    for i in range(size):
        runs = _mixed(runs + hashes[i:i + len(runs)])
    return np.unique(runs, return_counts=True)


@lru_cache(maxsize=64)
def _dart_counts(area: float):
    """Cumulative probabilities of 0, 1, 2, ... darts on an area."""
    import math
    import numpy as np
    return np.cumsum([math.exp(-area) * area ** n / math.factorial(n) for n in range(int(4 * area) + 20)])


def dart_signature(runs, counts, size: int = BANDS * ROWS):
    """The earliest dart of each coordinate.

    Time is cut into spans that double in length, so documents of any weight throw
    the same darts up to the time that fills all their coordinates.
    """
    import numpy as np
    # One unit of weight each: the first occurrence of a run, the second, ...
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    units = _mixed(np.repeat(runs, counts) + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    until = max(FINEST, int(np.ceil(np.log2(size * (np.log(size) + 2) / len(units)))))
    found, span = [], FINEST
    while True:
        while span <= until:
            begin, end = (0.0 if span == FINEST else 2.0 ** (span - 1)), 2.0 ** span
            # Regions hold a few darts each: late spans are cut into equal parts.
            parts = max(1, int(end - begin) // 4)
            width, part = (end - begin) / parts, np.tile(np.arange(parts), len(units))
            cell = _mixed(np.repeat(units, parts) ^ ((part << 8) + span - FINEST + 1).astype(np.uint64))
            thrown = np.searchsorted(_dart_counts(width), (cell >> np.uint64(11)) * 2.0 ** -53)
            turn = np.arange(thrown.sum()) - np.repeat(np.cumsum(thrown) - thrown, thrown)
            dart = _mixed(np.repeat(cell, thrown) + (turn + 1).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
            time = begin + width * (np.repeat(part, thrown) + (_mixed(dart) >> np.uint64(11)) * 2.0 ** -53)
            # Coordinate, then time: positive floats sort as their bits do, and a dart's time tells it from others.
            found.append((dart % np.uint64(size) << np.uint64(52)) | (time.view(np.uint64) >> np.uint64(12)))
            span += 1
        keys = np.sort(np.concatenate(found))
        coordinate = keys >> np.uint64(52)
        first = np.flatnonzero(np.append(True, coordinate[1:] != coordinate[:-1]))
        if len(first) == size:
            return _mixed(keys[first])
        until += 1


def band_keys(signature, bands: int = BANDS):
    import numpy as np
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, content, bands) of each text; ``content`` is the hash of the weighted set, empty without words."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            contents, bands = [], []
            for text in batch.column(1).to_pylist():
                runs, counts = shingles(text)
                if len(runs):
                    own = _mixed(runs + counts.astype(np.uint64))
                    contents.append(f"{int(own.sum()):x}-{int(np.bitwise_xor.reduce(_mixed(own))):x}")
                    bands.append(band_keys(dart_signature(runs, counts)))
                else:
                    contents.append("")
                    bands.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(contents, pa.string()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "content", "bands"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, content string, bands array<long>")


class Comparison:
    """Weighted Jaccard similarity of any text to all of a block of texts at once."""

    def __init__(self, texts: list[str]):
        import numpy as np
        units = [self._units(text) for text in texts]
        self.sizes = np.array([len(u) for u in units])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known, self.ids = np.unique(np.concatenate(units), return_inverse=True)

    @staticmethod
    def _units(text: str):
        """One hash for the first occurrence of a run, one for the second, ..."""
        import numpy as np
        runs, counts = shingles(text)
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return _mixed(np.repeat(runs, counts) + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def similar(self, text: str, least: float = SIMILARITY):
        """Positions of the texts that are at least ``least`` similar to ``text``."""
        import numpy as np
        units = self._units(text)
        if not len(self.known):
            return np.flatnonzero(self.sizes == len(units))
        at = np.minimum(np.searchsorted(self.known, units), len(self.known) - 1)
        held = np.zeros(len(self.known), np.int64)
        held[at[self.known[at] == units]] = 1
        both = np.where(self.sizes > 0, np.add.reduceat(np.append(held[self.ids], 0), self.starts), 0)
        return np.flatnonzero(both >= least * (self.sizes + len(units) - both))


def linked_in_block(table):
    """(src, dst) from one document of each class of a block to every document of the class."""
    import pyarrow as pa
    ids, texts = table["doc_id"].to_pylist(), table["text"].to_pylist()
    block, root = Comparison(texts), [None] * len(ids)
    for first in range(len(ids)):
        if root[first] is None:
            root[first], reached = first, [first]
            while reached:
                for other in block.similar(texts[reached.pop()]):
                    if root[other] is None:
                        root[other] = first
                        reached.append(other)
    kind = table.schema.field("doc_id").type
    return pa.table({"src": pa.array([ids[i] for i in root], kind), "dst": pa.array(ids, kind),
                     "blocks": table["blocks"]})


def linked_to_visitors(table):
    """(src, dst) labels of different classes with a link between a visitor and a resident of a block."""
    import pyarrow as pa
    rows = table.select(["label", "text", "visits"]).to_pylist()
    residents, found = [r for r in rows if not r["visits"]], set()
    if residents:
        block = Comparison([r["text"] for r in residents])
        for row in rows:
            if row["visits"]:
                found |= {(row["label"], residents[i]["label"]) for i in block.similar(row["text"])}
    found = [pair for pair in found if pair[0] != pair[1]]
    kind = table.schema.field("label").type
    return pa.table({"src": pa.array([a for a, _ in found], kind), "dst": pa.array([b for _, b in found], kind)})


def classes_of_groups(candidates: DataFrame) -> DataFrame:
    """(node, label) of the documents of candidate groups, linked by full comparison of their texts.

    ``candidates`` (group, doc_id, text) is read more than once and must be a stored
    table.  Each group is dealt into blocks.  Documents are compared within their
    block and with a few pivots that all blocks see, which joins most of a large
    group.  Documents outside the largest class so far then visit every block.  So
    every two documents of a group are compared unless they are in one class already,
    and a task holds a bounded number of texts and returns one link for each at most.
    """
    kind = candidates.schema["doc_id"].dataType.simpleString()
    sizes = (candidates.groupBy("group", "doc_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"))
             .groupBy("group").agg(F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.max("n").alias("texts")))
    # A document id with several texts may join classes, which only the groups of several blocks look for.
    sizes = sizes.select("group", "n", F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil(F.col("chars") / BLOCK_CHARS),
                                                  F.least("texts", F.lit(2))).cast("int").alias("blocks"))
    dealt = candidates.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    pivot = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), "n") < PIVOTS
    seen = dealt.withColumn("block", F.explode(F.when(pivot, every).otherwise(F.array("block"))))
    links = stored(seen.groupBy("group", "block").applyInArrow(linked_in_block, f"src {kind}, dst {kind}, blocks int"), "links")
    settled = links.filter("blocks = 1").select(F.col("dst").alias("node"), F.col("src").alias("label"))

    joined = connected_components(links.filter("blocks > 1"))
    large = dealt.filter("blocks > 1")
    labels = stored(large.select("group", "doc_id").distinct().join(joined, F.col("doc_id") == F.col("node"), "left")
                    .select("group", F.col("doc_id").alias("node"), F.coalesce("label", "doc_id").alias("label")), "labels")
    counts = labels.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    shelf = (F.col("block") / VISITORS).cast("int")
    shelves = F.sequence(F.lit(0), ((F.col("blocks") - 1) / VISITORS).cast("int"))
    housed = (large.join(labels.select(F.col("node").alias("doc_id"), "label"), "doc_id").join(largest, "group")
              .select("group", "label", "largest", "text", "block", "blocks"))
    residents = housed.select("group", "block", F.explode(shelves).alias("shelf"), "label", "text", F.lit(False).alias("visits"))
    visitors = (housed.filter("label != largest")
                .select("group", F.explode(every).alias("block"), shelf.alias("shelf"), "label", "text", F.lit(True).alias("visits")))
    met = (residents.unionByName(visitors).groupBy("group", "block", "shelf")
           .applyInArrow(linked_to_visitors, f"src {kind}, dst {kind}"))
    merged = connected_components(met).withColumnRenamed("node", "_label").withColumnRenamed("label", "_merged")
    return settled.unionByName(labels.join(merged, labels["label"] == merged["_label"], "left")
                               .select("node", F.coalesce("_merged", "label").alias("label")))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the class of near copies it belongs to.

    Two documents are linked if their similarity is at least 0.8; classes are the
    connected documents.  ``class_id`` is the smallest doc_id of the class, whose
    document stays.  Texts without words form one class.  A NULL text counts as empty;
    rows without ``doc_id`` are no class and stay; repeated rows are in one class; an id
    with several texts has a row for each;
    other columns are ignored; an empty table gives an empty result.

    Documents of equal weighted sets are one from the start.  Those that share bands,
    directly or through others, form candidate groups, and only their texts are read
    again, for the full comparison.

    Returns doc_id, class_id, class_size, kept.
    """
    ready(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sketches = stored(_sketches(texts), "sketches", batch_rows=1000)
    known = sketches.filter("doc_id IS NOT NULL")
    ones = known.groupBy("content").agg(F.min("doc_id").alias("one"))
    members = stored(known.select("doc_id", "content").join(ones, "content").select("doc_id", "one"), "members")
    alone = members.filter("doc_id = one").select("doc_id").distinct()
    buckets = known.join(alone, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    heads = buckets.groupBy("band").agg(F.min("doc_id").alias("src"), F.max("doc_id").alias("last")).filter("src < last")
    # One link from each document to the first of its buckets' heads, and one between two heads that share documents.
    met = buckets.join(heads, "band").groupBy("doc_id").agg(F.min("src").alias("src"), F.collect_set("src").alias("heads"))
    meets = (met.select("src", F.col("doc_id").alias("dst"))
             .unionByName(met.select("src", F.explode("heads").alias("dst")).distinct()))
    groups = connected_components(meets).select(F.col("node").alias("doc_id"), F.col("label").alias("group"))
    candidates = stored(texts.join(groups, "doc_id").filter("text != ''").select("group", "doc_id", "text"), "candidates")

    labels = classes_of_groups(candidates)
    classes = stored(members.join(labels, members["one"] == labels["node"], "left")
                     .select("doc_id", F.coalesce("label", "one").alias("label")), "classes")
    sizes = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    nameless = sketches.filter("doc_id IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return (classes.join(sizes, "label")
            .select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
            .unionByName(nameless))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, also of fully repeated rows."""
    classes = stored(near_copies(docs).select("doc_id", "kept"), "kept")
    gone = stored(classes.filter("NOT kept").select("doc_id").distinct(), "gone")
    return without_repeated_rows(docs.join(gone, "doc_id", "left_anti").select(*docs.columns), classes.filter("kept"))
