"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks.

Each source is a stream of words, its documents in seeded order, cut into shards
and the shards into blocks of equal length.  A source's target is a number of
blocks.  They are dealt to its shards by highest quotients, so every shard gets an
integer quota and the quotas add up to the target; a seeded run of a shard's blocks
fills its quota.  Only the two documents at the ends of a run are taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.common import GAP, count_words, ready, stored, text_or_empty

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_WORDS = 32
LEAST_BLOCKS = 1000  # small sources and shards have shorter blocks, so that they meet their targets too
SHARD_WORDS = 1_000_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """(source, number, source_size, target) for (source, size) rows, sources numbered from 0.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source; what is over goes to the other sources by weight.  That is the level
    of a water filling, found as the largest of the levels at which the sources
    that fill up first are full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    weighted = (totals.withColumn("number", F.row_number().over(order) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1))
                .withColumn("cap", most * F.col("source_size").cast("double")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    room = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (weighted.withColumn("level", room / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "number", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def shard_quotas(shards: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``shards`` (number, shard, blocks, share) with the blocks that each takes as ``quota``.

    A source takes ``share`` times its blocks, rounded.  These go one by one to the shard
    with the highest quotient blocks / (2 k + 1), k being what it has won so far.  Far
    from its even part a shard surely wins or loses, so only the few quotients around
    it are ranked.  No shard takes a block more than ``most`` times.
    """
    source = Window.partitionBy("number")
    whole, seats = F.sum("blocks").over(source), F.floor(F.col("share") * F.sum("blocks").over(source) + 0.5)
    even = F.floor(seats * F.col("blocks") / F.greatest(whole, F.lit(1)))
    slack = F.ceil(F.col("blocks") * F.count(F.lit(1)).over(source) / F.greatest(2 * whole, F.lit(1))) + 1
    bounds = (shards.withColumn("seats", seats).withColumn("even", even).withColumn("slack", slack)
              .withColumn("sure", F.greatest(F.col("even") - F.col("slack"), F.lit(0)))
              .withColumn("top", F.least(F.col("even") + F.col("slack"), most * F.col("blocks")))
              .withColumn("open", F.col("seats") - F.sum("sure").over(source)))
    tries = bounds.filter("top > sure").withColumn("k", F.explode(F.sequence(F.col("sure"), F.col("top") - 1)))
    ranking = source.orderBy(F.desc(F.col("blocks") / (2 * F.col("k") + 1)), "shard", "k")
    won = F.row_number().over(ranking) <= F.col("open")
    return (tries.withColumn("won", won.cast("long")).groupBy(*shards.columns)
            .agg((F.first("sure") + F.sum("won")).alias("quota")))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    A document is taken ``copies`` times whole and once more from word
    ``first_word`` on for ``part_words`` words, running on from its end to its
    start if need be; ``taken`` is the total.  A NULL text has no words and is
    taken 0 times; a NULL source is a source of its own; reruns give the same
    result; an empty table gives an empty one.

    Returns doc_id, source, size, source_size, target, copies, first_word,
    part_words, taken.
    """
    ready(docs.sparkSession)
    sizes = stored(docs.select("doc_id", "source", count_words(text_or_empty()).alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most)
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    rows = (sizes.alias("s").join(targets.alias("t"),
                                  F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.*", "number", "source_size", "target")
            .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("shard", F.pmod(F.xxhash64("order"), shards)))
    longest = max(1, min(block_words, shard_words // LEAST_BLOCKS))
    block = F.least(F.lit(longest), F.greatest(F.floor(F.col("source_size") / LEAST_BLOCKS), F.lit(1)))
    claims = (rows.groupBy("number", "shard")
              .agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
              .filter("shard_size > 0")
              .select("number", "shard", "shard_size", (F.col("target") / F.col("source_size")).alias("share"),
                      F.greatest(F.floor(F.col("shard_size") / block + 0.5), F.lit(1)).alias("blocks")))
    quotas = shard_quotas(claims, most).select("number", "shard", "shard_size", "blocks", "quota")
    stream = Window.partitionBy("number", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(stream), F.lit(0))).join(quotas, ["number", "shard"], "left")

    def words_before(block: Column) -> Column:
        """Words of the shard before a block; after the last block the shard starts anew."""
        lap = F.floor(block / F.col("blocks"))
        return lap * F.col("shard_size") + F.floor((block - lap * F.col("blocks")) * F.col("shard_size") / F.col("blocks"))

    first_block = F.pmod(F.xxhash64("number", "shard", F.lit(seed)), F.col("blocks"))
    run = (placed.withColumn("copies", F.floor(F.col("quota") / F.col("blocks")))
           .withColumn("from", words_before(first_block))
           .withColumn("to", words_before(first_block + F.pmod("quota", "blocks"))))
    end = F.col("start") + F.col("size")

    def overlap(a: Column, b: Column) -> Column:
        return F.greatest(F.lit(0), F.least(b, end) - F.greatest(a, F.col("start")))

    lap = F.col("shard_size")
    tail, head = overlap(F.col("from"), F.col("to")), overlap(F.col("from") - lap, F.col("to") - lap)
    first = F.when(tail > 0, F.greatest(F.col("from") - F.col("start"), F.lit(0))).otherwise(F.lit(0))
    none = F.col("size") == 0
    return (run.withColumn("part_words", F.when(none, F.lit(0)).otherwise(tail + head).cast("long"))
            .withColumn("first_word", F.when(none, F.lit(0)).otherwise(first).cast("long"))
            .withColumn("copies", F.when(none, F.lit(0)).otherwise(F.col("copies")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "first_word", "part_words",
                    (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row for each whole copy and one for a part.

    A part is its words joined by single blanks, with ``n_chars`` (if there is
    such a column) counted anew.  Documents without words are not in the mix;
    rows that share a ``doc_id`` are all taken as the smallest of them is.
    """
    takes = (mix_sources(docs, **options).filter("taken > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.min(F.struct("size", "copies", "first_word", "part_words")).alias("_take")))
    joined = docs.join(takes, docs["doc_id"].eqNullSafe(takes["_id"]))
    words = F.split(F.regexp_replace("text", f"^{GAP}|{GAP}$", ""), GAP)
    wrapped = F.greatest(F.col("_take.first_word") + F.col("_take.part_words") - F.col("_take.size"), F.lit(0))
    part = F.array_join(F.concat(
        F.slice(words, (F.col("_take.first_word") + 1).cast("int"), (F.col("_take.part_words") - wrapped).cast("int")),
        F.slice(words, F.lit(1), wrapped.cast("int"))), " ")
    whole = F.when(F.col("_take.part_words") >= F.col("_take.size"), F.col("text"))
    texts = F.concat(F.array_repeat("text", F.col("_take.copies").cast("int")),
                     F.when(F.col("_take.part_words") > 0, F.array(F.coalesce(whole, part))).otherwise(F.array()))
    out = joined.withColumn("_text", F.explode(texts))
    chars = F.char_length("_text").cast("long")
    return out.select(*[F.col("_text").alias(c) if c == "text" else chars.alias(c) if c == "n_chars" else docs[c]
                        for c in docs.columns])
