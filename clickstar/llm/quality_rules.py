"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import GAP, WHITE_SPACE, let, text_or_empty

SYMBOLS = "#*$%&|<>"

# Frequent function words of the corpus languages: English, German, French, Spanish.
STOP_WORDS = ("the of and to in is that for it as was with be by on not he she this are or from at which have "
              "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
              "de la le et les des en un une du dans que est pour qui par sur au "
              "el los las y del se con una por su para es al lo como").split()

# (measure, smallest allowed value, largest allowed value); None leaves a side open.
RULES = (
    ("n_words", 50, None),
    ("repeat_ratio", None, 0.5),
    ("word_length", 2.0, 12.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.05, None),
    ("dup_line_ratio", None, 0.3),
)

# Rules whose failure is reported on its own, as every data set drops such texts.
BASE_RULES = ("n_words", "repeat_ratio")


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more, the first one included."""
    def of(ws: Column) -> Column:
        windows = F.transform(F.slice(ws, F.lit(1), F.greatest(F.size(ws) - 2, F.lit(0))),
                              lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
        return let(windows, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0))
                   .otherwise(covered(hs)))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their starts in order tell the words covered.
        in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(in_order, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])),
            lambda x: x["i"])))
        return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                           lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(3))).alias("n")),
                           lambda a: a["n"])
    return let(words, of)


def measures(text: Column) -> dict[str, Column]:
    """The measures of a text and of its arrays ``words`` and ``lines`` (columns of the same row)."""
    words, lines = F.col("words"), F.col("lines")
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "repeat_ratio": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
        "symbol_ratio": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "stop_word_ratio": F.col("n_stop_words") / n,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def passes(rules) -> Column:
    """One condition out of a table of rules."""
    ok = F.lit(True)
    for measure, low, high in rules:
        if low is not None:
            ok = ok & (F.col(measure) >= low)
        if high is not None:
            ok = ok & (F.col(measure) <= high)
    return ok


def quality_rules(docs: DataFrame, rules=RULES) -> DataFrame:
    """Measures and verdict of every document.

    A NULL text counts as empty and fails; other columns than ``doc_id`` and
    ``text`` are ignored; repeated rows are judged each; an empty table gives an
    empty result.  ``base_failed`` tells texts that are too short or mostly repeat
    themselves; ``kept`` holds if every rule does.

    Returns doc_id, n_words, the other measures, base_failed, kept.
    """
    text = F.col("_text")
    split = docs.select("doc_id", text_or_empty().alias("_text"))
    split = split.select("doc_id", "_text",
                         F.filter(F.split(text, GAP), lambda w: w != "").alias("words"),
                         F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "").alias("lines"))
    columns = measures(text)
    counts = {k: v for k, v in columns.items() if k.startswith("n_") or k == "word_chars"}
    ratios = {k: v for k, v in columns.items() if k not in counts}
    measured = split.select("doc_id", *[v.alias(k) for k, v in counts.items()])
    measured = measured.select("*", *[v.alias(k) for k, v in ratios.items()])
    base = passes([r for r in rules if r[0] in BASE_RULES])
    return measured.select("*", (~base).alias("base_failed"), passes(rules).alias("kept"))
