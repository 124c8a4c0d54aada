"""Exact deduplication by deterministic block naming.

Every normalised text is cut into fixed-size blocks.  Equal blocks get one
integer name, different blocks different ones.  Names of adjacent blocks are then
named as pairs, again and again, until one name is left per document.  Naming is
injective at every level, so two documents share a name only if their texts are
equal: no hash decides.  Hashes only carry names back to their rows; blocks whose
hashes clash are told apart by content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import WHITE_SPACE, ready, stored, text_or_empty, without_repeated_rows

BLOCK_CHARS = 16384


def without_white_space(text: Column) -> Column:
    """The text without blanks, tabs and line ends."""
    return F.translate(text, WHITE_SPACE, "")


def _blocks(text: Column, size: int) -> Column:
    """Consecutive blocks of ``size`` characters; an empty text has one empty block."""
    return (F.when(F.char_length(text) <= size, F.array(text))
            .otherwise(F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % size), F.lit(0))))


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """(key, name, variant): one name per distinct block.

    ``variant`` holds the block itself where several blocks share a hash key and
    is NULL elsewhere.  Copies collapse before the shuffle.
    """
    distinct = blocks.groupBy("key").agg(F.array_sort(F.collect_set("block")).alias("found"))
    return stored(distinct.select("key", (F.size("found") > 1).alias("clash"), F.explode("found").alias("block"))
                  .select("key", F.monotonically_increasing_id().alias("name"),
                          F.when(F.col("clash"), F.col("block")).alias("variant")), "block-names")


def block_names(docs: DataFrame, block_chars: int = BLOCK_CHARS, key=F.xxhash64) -> DataFrame:
    """``docs`` (row_id, normal, carried columns) with ``normal`` replaced by (level, name).

    Two rows get the same (level, name) exactly if their ``normal`` is equal.
    Rows may share a ``row_id`` only if their ``normal`` is equal.
    ``key`` maps a block to the hash that joins names back.
    """
    carried = [c for c in docs.columns if c != "normal"]
    cut = (docs.select(*carried, F.posexplode(_blocks(F.col("normal"), block_chars)).alias("pos", "block"))
           .withColumn("key", key(F.col("block"))))
    names = _name_blocks(cut.select("key", "block"))
    rows = cut.drop("block").join(names.filter(F.col("variant").isNull()).select("key", "name"), "key")
    clashing = names.filter(F.col("variant").isNotNull())
    if not clashing.isEmpty():
        told = (cut.join(clashing, (cut["key"] == clashing["key"]) & (cut["block"] == clashing["variant"]))
                .select(*carried, "pos", "name"))
        rows = rows.select(*carried, "pos", "name").unionByName(told)
    rows = stored(rows.select(*carried, "pos", "name"), "named-blocks")
    longest = rows.agg(F.max("pos")).first()[0] or 0
    if longest == 0:
        return rows.select(*carried, F.lit(0).alias("level"), "name")

    # Texts of one block are done; the others, of which there are few, go on in pairs.
    several = rows.filter(F.col("pos") > 0).select("row_id").distinct()
    parts = stored(rows.join(several, "row_id", "left_semi").select("row_id", "pos", "name"), "long-texts")
    level = 0
    while longest > 0:
        level += 1
        pairs = (parts.groupBy("row_id", F.floor(F.col("pos") / 2).alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
        named = stored(pairs.select("left", "right").distinct()
                       .withColumn("name", F.monotonically_increasing_id()), "pair-names")
        parts = stored(pairs.join(named, ["left", "right"]).select("row_id", "pos", "name"), "named-pairs")
        longest //= 2
    done = parts.select("row_id", F.lit(level).alias("level"), "name")
    firsts = rows.filter(F.col("pos") == 0)
    return (firsts.join(several, "row_id", "left_anti").select(*carried, F.lit(0).alias("level"), "name")
            .unionByName(firsts.drop("name").join(done, "row_id").select(*carried, "level", "name")))


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS, key=F.xxhash64) -> DataFrame:
    """One row per document with the document that stands for all of equal text.

    Texts are equal if they are identical without white space; a NULL text counts
    as empty.  Of equal texts the longest original stays, then the smallest
    ``doc_id``.  Rows that repeat a ``doc_id`` are rows of their own; all rows of
    the ``doc_id`` that stays are kept.  Columns besides ``doc_id`` and ``text``
    are ignored; an empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    ready(docs.sparkSession)
    text = text_or_empty()
    rows = docs.select("doc_id", F.char_length(text).cast("long").alias("chars"),
                       without_white_space(text).alias("normal"))
    rows = (rows.withColumn("text_sha256", F.sha2(F.encode("normal", "UTF-8"), 256))
            .withColumn("row_id", F.struct("doc_id", "text_sha256")))
    named = block_names(rows, block_chars, key)
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("order")))
    groups = (named.groupBy("level", "name")
              .agg(F.count(F.lit(1)).alias("group_size"), (-best["order"]).alias("keep_id")))
    return (named.join(groups, ["level", "name"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, also of fully repeated rows.

    The ids that go are looked up, not those that stay: they are fewer as a rule, and a
    short list spares the texts a shuffle.
    """
    copies = stored(exact_copies(docs).select("doc_id", "kept"), "kept")
    gone = stored(copies.groupBy(F.col("doc_id").alias("_gone")).agg(F.max("kept").alias("stays"))
                  .filter("NOT stays").select("_gone"), "gone")
    left = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone"]), "left_anti")
    return without_repeated_rows(left, copies.filter("kept"))
