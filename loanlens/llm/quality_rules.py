"""Document quality rules as one projection over the text column.

A table of thresholds names measures (word length, symbols, stop words,
repeated lines and so on) and the range in which each must lie. The table is
compiled into plain column expressions, so every text is judged inside the
engine, without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import whole_row

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "with", "be", "have", "it", "this", "as", "by",
    "der", "die", "das", "und", "von", "zu", "den", "mit", "ist", "ein", "eine", "nicht", "sich", "im",
    "le", "la", "les", "des", "et", "un", "une", "que", "qui", "dans", "pour", "sur", "est", "du", "de",
    "el", "los", "las", "y", "en", "del", "por", "para", "con", "se", "al", "lo", "su",
)


class Threshold(NamedTuple):
    """``measure`` must be at least ``low`` and at most ``high``; None leaves a side open."""
    measure: str
    low: float | None
    high: float | None


THRESHOLDS = (
    Threshold("mean_word_length", 2.0, 15.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("stop_word_share", 0.02, None),
    Threshold("duplicate_line_share", None, 0.3),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the whole input row) and the counts that the rules use.

    A null text counts as empty: all counts are 0.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(whole_row(docs), t.alias("t"), F.array_remove(F.split(t, BREAKS), "").alias("words"))
    lines = F.filter(F.split("t", "\n"), lambda x: F.translate(x, SPACES, "") != "")
    counted = split.select(
        "row", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("t", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("t") - F.length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).alias("windows"))
    # Sorted by hash, equal windows are neighbours. Their starts, sorted again, each cover the words up to the
    # next start, five at most. Most texts repeat no window; only the others are sorted.
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))))
    sorted_windows = counted.withColumn("windows", ordered)
    starts = F.array_sort(F.transform(
        F.filter("windows", lambda g, i: g["hash"].eqNullSafe(F.get("windows", i + 1)["hash"])
                 | g["hash"].eqNullSafe(F.get("windows", i - 1)["hash"])),
        lambda g: g["start"]))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    stop = F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS)))
    counts = F.struct(
        "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), stop.cast("long").alias("n_stop_words"))
    # As rows of a generator the counts are computed once. A filter on plain expressions would be pushed below and
    # compute them again for each use.
    return sorted_windows.withColumn("starts", starts).select("row", F.inline(F.array(counts)))


# One word more and one repeated line less, so that a short clean text doesn't fail by a single word or line.
MEASURES = {
    "mean_word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbols_per_word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "stop_word_share": lambda: (F.col("n_stop_words") + 1) / F.greatest("n_words", F.lit(1)),
    "duplicate_line_share": lambda: (F.col("n_dup_lines") - 1) / F.greatest("n_lines", F.lit(1)),
}


def judge(docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, text: str = "text") -> DataFrame:
    """Every row with its counts, the rules it broke, and ``kept``.

    ``base_failed`` marks texts of fewer than ten words, or with over a fifth
    of their words in repeated five-word windows. A null or empty text fails.
    """
    checks = []
    for rule in thresholds:
        value = MEASURES[rule.measure]()
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.measure)))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured(docs, text)
            .withColumns({"base_failed": base_failed, "broken_rules": F.array_compact(F.array(*checks))})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))
