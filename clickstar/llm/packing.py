"""Packing documents into sequences of bounded length by minimum bin slack.

How a sequence can be filled depends only on the lengths at hand, and there are
at most as many different lengths as a sequence has tokens.  So the plan is made
over the histogram of lengths, whose size does not grow with the corpus: each bin
takes the longest piece left and then the combination of other lengths that
leaves the least slack, found by a subset-sum search in a bit set.  A combination
is used for as many bins as the counts allow.  Spark then places the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.common import ready, stored, text_or_empty
from clickstar.llm.tokens import vocabulary_path, word_encoder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARD_PIECES = 50_000
PORTION_BYTES = 4_000_000  # ids that a task holds before it passes them on


def token_pieces(docs: DataFrame, tokenizer: str | None = None, most: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``most`` tokens, each document closed by the end id.

    Only documents longer than ``most`` are cut, and only their last piece may be
    shorter.  Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the
    ids as little-endian unsigned 32-bit bytes.
    """
    path = tokenizer or vocabulary_path()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        encoder = word_encoder(path)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

            def table(rows: list):
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                return pa.RecordBatch.from_arrays(columns, names[:len(columns)])
            rows, held = [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * most)):
                    part = ids[at:at + 4 * most]
                    rows.append((doc.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
                    held += len(part) if with_ids else 40
                    if held >= PORTION_BYTES:
                        yield table(rows)
                        rows, held = [], 0
            if rows:
                yield table(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(cut, schema)


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """Lengths from ``counts`` that together leave the least of ``room`` free.

    Bit s of the set says that some combination of the lengths read so far has
    sum s.  The sets before each step lead back from the best sum to its lengths.
    """
    sums, steps, all_room = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        copies, take = min(counts[length], room // length), 1
        while copies > 0 and not sums >> room & 1:
            take = min(take, copies)
            steps.append((length, take, sums))
            sums |= sums << (length * take) & all_room
            copies, take = copies - take, take * 2
        if sums >> room & 1:
            break
    best, chosen = sums.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            chosen += [length] * take
            best -= length * take
    return chosen


def plan_bins(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: copies}) such that all pieces of the histogram are used exactly once."""
    left, plan = dict(histogram), []
    for longest in sorted(histogram, reverse=True):
        while longest in left:
            left[longest] -= 1
            lengths = [longest, *fullest(room - longest, {k: v for k, v in left.items() if v})]
            left[longest] += 1
            bin_ = {x: lengths.count(x) for x in set(lengths)}
            times = min(left[x] // n for x, n in bin_.items())
            plan.append((times, bin_))
            for x, n in bin_.items():
                left[x] -= times * n
                if not left[x]:
                    del left[x]
    return plan


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence each lies in and its offset there.

    ``pieces`` (doc_id, piece, length, ...) is read more than once and must be a
    stored table.  Pieces of equal length are numbered in shards of bounded size,
    so a frequent length is spread over many tasks.
    """
    import pyarrow as pa
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, sequences = [], 0
    used = dict.fromkeys(histogram, 0)
    for times, bin_ in plan_bins(histogram, room):
        offset = 0
        for length, copies in bin_.items():
            slots.append((length, used[length], used[length] + copies * times, copies, sequences, offset))
            used[length] += copies * times
            offset += copies * length
        sequences += times
    # As an Arrow table it needs no Python worker of its own on the executors.
    names = ["_length", "low", "high", "copies", "first", "place"]
    slots = spark.createDataFrame(pa.table({n: pa.array([s[i] for s in slots], pa.int64()) for i, n in enumerate(names)}))

    shards = max(1, -(-sum(histogram.values()) // SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("length").alias("_l"), F.col("shard").alias("_s"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    in_shard = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("at", F.row_number().over(in_shard) - 1)
              .join(starts, (F.col("length") == F.col("_l")) & (F.col("shard") == F.col("_s")))
              .withColumn("rank", F.col("at") + F.col("base")))
    # A few rows for each of at most ``room`` lengths, whatever the size of the corpus.
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length"))
                         & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    turn = F.col("rank") - F.col("low")
    return placed.select(*pieces.columns, (F.col("first") + F.floor(turn / F.col("copies"))).alias("sequence_id"),
                         (F.col("place") + turn % F.col("copies") * F.col("length")).alias("offset"))


def packed_documents(docs: DataFrame, tokenizer: str | None = None, room: int = SEQUENCE_TOKENS,
                     with_ids: bool = False) -> DataFrame:
    """All documents packed into as few sequences of at most ``room`` tokens as the search finds.

    A NULL or empty text is the end id alone; repeated rows are packed each;
    columns besides ``doc_id`` and ``text`` are ignored; an empty table gives no
    pieces.  Returns doc_id, piece, start, length, ids_crc32, (ids,) sequence_id,
    offset.
    """
    ready(docs.sparkSession)
    return pack(stored(token_pieces(docs, tokenizer, room, with_ids), "pieces", batch_rows=1000), room)
