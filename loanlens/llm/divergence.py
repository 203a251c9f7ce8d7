"""How far the word use of sources drifts apart, per language.

Each source of a language gives every kept term a share of its words, in whole
billionths, so all sums are exact. The distance of two sources is the sum of the
differences of these shares over all kept terms. Most terms are missing from most
sources, and pairing up the sources of each term would emit a row per pair. Instead
the terms are dealt into blocks. Within a block an index lists the sources of each
term. Every source in turn scatters its terms through that index into one dense
row of sums, with a place per peer, as in row-wise multiplication of sparse matrices.

Terms that a source lacks still have a share there, its baseline. So the row starts
from what the difference would be if the two sources had no term in common,
found from sorted shares and their running sums, and each common term adds a correction.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import stored

# Maps A-Z to a-z, and every other ASCII character but a-z to a space. Bytes of other characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
UNIT = 1_000_000_000  # shares are whole billionths
SMOOTHING = 5  # occurrences that every term has in addition


def term_counts(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """lang, source, term, ``n`` occurrences and ``docs`` with the term, summed up per task.

    Each group also has a row for the term '', so that groups without terms are
    known. A task passes its counts on whenever it holds more than ``held`` terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = {}

        def emptied():
            for (lang, source), (n, texts) in counts.items():
                terms = [b"", *n]
                yield pa.record_batch([
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                    pa.array([0, *map(texts.__getitem__, n)], pa.int64())], ["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
                words = text.as_py().translate(LETTERS).split()
                n, docs_with = counts.setdefault((lang, source), (Counter(), Counter()))
                n.update(words)
                docs_with.update(set(words))
            if sum(len(n) for n, _ in counts.values()) > held:
                yield from emptied()
        yield from emptied()

    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return known.mapInArrow(run, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, words: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + SMOOTHING) / (words + SMOOTHING * terms)), in decimals that can't overflow; 0 without terms."""
    wide = lambda c: c.cast("decimal(19,0)")
    part, all_ = wide(n + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)"), wide(words + SMOOTHING * terms)
    return F.when(terms > 0, F.lit(1) + F.call_function("div", part, all_)).otherwise(0)


class Block:
    """Some terms of one language with their shares in each source that has them."""

    def __init__(self, base: np.ndarray, terms: int, source: np.ndarray, term: np.ndarray, share_: np.ndarray):
        self.base, self.terms = base, terms
        order = np.lexsort((source, term))
        self.source, self.share, term = source[order], share_[order], term[order]
        self.first = np.searchsorted(term, term, "left")
        self.length = np.searchsorted(term, term, "right") - self.first
        by_source = np.lexsort((self.share, self.source))
        self.rows = np.split(by_source, np.searchsorted(self.source[by_source], np.arange(1, len(base))))
        self.running = [np.append(0, np.cumsum(self.share[row])) for row in self.rows]
        self.sizes = np.array([len(row) for row in self.rows])

    def to(self, s: int, level: np.ndarray | int) -> np.ndarray:
        """The summed difference between the terms of source ``s`` and each ``level``."""
        own, running = self.share[self.rows[s]], self.running[s]
        below = np.searchsorted(own, level)
        return level * below - running[below] + running[-1] - running[below] - level * (len(own) - below)

    def row(self, s: int) -> np.ndarray:
        """The distance from source ``s`` to every source over this block's terms."""
        apart = np.abs(self.base - self.base[s])
        total = (self.to(s, self.base) + np.array([self.to(t, self.base[s]) for t in range(len(self.base))])
                 + (self.terms - self.sizes - self.sizes[s]) * apart)
        own = self.rows[s]
        length = self.length[own]
        at = np.arange(length.sum()) + np.repeat(self.first[own] - np.cumsum(length) + length, length)
        peer, theirs, mine = self.source[at], self.share[at], np.repeat(self.share[own], length)
        np.add.at(total, peer, np.abs(mine - theirs) - np.abs(mine - self.base[peer]) - np.abs(theirs - self.base[s]) + apart[peer])
        return total


def audit(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, volume: int = 100_000, cells: int = 4_000_000) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses.

    Terms are runs of letters A-Z, taken as a-z, and of characters beyond ASCII.
    A language keeps those found in at least ``least_docs`` of its documents.
    Each source of ``docs`` (text, lang, source; null counts as '') has rows of
    two kinds. In part ``pair``, ``item`` is another source of the language and
    ``value`` their distance in billionths, ranked from the farthest. In part
    ``term``, ``item`` is a term that has a larger share in the source than in the
    whole language and ``value`` the difference; the ``top_terms`` largest are
    returned. Ties go to the smaller item in UTF-8 order. Sources without any
    term still have all their pairs, and repeated rows count each time.

    A task holds about ``volume`` shares and computes about ``cells`` distances, or one source's row.
    """
    counts = stored(term_counts(docs), "term-counts")
    known = counts.where("term != ''")
    kept = known.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang")).where(
        F.col("docs") >= least_docs).drop("docs")
    used = stored(known.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    langs = counts.where("term = ''").groupBy("lang").agg(F.count("*").alias("sources")).join(
        used.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_words"),
                                 F.count("*").alias("shares")), "lang", "left").na.fill(0)
    # Blocks of terms, and parts of the sources whose rows a task computes.
    langs = stored(langs.withColumn("blocks", F.ceil(F.col("shares") / volume + 0.5))
                   .withColumn("parts", F.ceil(F.col("sources") * F.col("sources") / cells + 0.5)), "languages")
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = stored(counts.where("term = ''").select("lang", "source").join(words, ["lang", "source"], "left").na.fill(0, ["words"])
                    .join(langs, "lang").withColumn("base", share(F.lit(0), F.col("words"), F.col("terms"))), "sources")
    shares = stored(used.join(groups.drop("base"), ["lang", "source"]).select(
        "lang", "source", "term", "blocks", "parts", share(F.col("n"), F.col("words"), F.col("terms")).alias("share"),
        share(F.col("in_lang"), F.col("lang_words"), F.col("terms")).alias("lang_share")), "shares")

    def distances(sources: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        names = pd.Index(sources["source"])
        term, distinct = pd.factorize(shares["term"])
        block = Block(sources["base"].to_numpy(), len(distinct), names.get_indexer(shares["source"]), term, shares["share"].to_numpy())
        own = np.flatnonzero(sources["own"])
        rows = np.array([block.row(s) for s in own], np.int64).reshape(len(own), len(names))
        other = np.tile(np.arange(len(names)), len(own))
        pairs = pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else "", "source": names[np.repeat(own, len(names))],
                              "item": names[other], "value": rows.ravel()})
        return pairs[np.repeat(own, len(names)) != other]

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    dealt = groups.withColumn("block", each("blocks")).withColumn("part", each("parts")).withColumn(
        "own", F.pmod(F.xxhash64("source"), "parts") == F.col("part")).select("lang", "block", "part", "source", "base", "own")
    listed = shares.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).withColumn("part", each("parts")).select(
        "lang", "block", "part", "source", "term", "share")
    keys = ["lang", "block", "part"]
    pairs = (dealt.groupBy(keys).cogroup(listed.groupBy(keys))
             .applyInPandas(distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    over = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"),
                                                     (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns).unionByName(
        over.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns))
