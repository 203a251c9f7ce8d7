"""Identify languages by compression: a text shrinks most with a dictionary of its own language.

For each language some labelled text becomes a raw-content dictionary of the
zstandard compressor. A text is compressed once per language; the smallest
result names the language. If the runner-up is nearly as small, the text is
rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import whole_row

UNKNOWN = "und"
CHUNK = 2048  # bytes compressed at a time, so that a long text keeps using the dictionary, not its own start
OTHERS = re.compile(r"[\W\d_]+")
RESULT = "lang string, score double, margin double, rejected boolean"


def letters(text: str) -> bytes:
    """The text's words in lower case; digits, symbols and capitals say little about its language."""
    return OTHERS.sub(" ", text.lower()).encode()


def learn(docs: DataFrame, per_language: int = 160, sample_chars: int = 600) -> dict[str, bytes]:
    """Raw-content dictionaries by language from labelled ``docs`` (text, lang).

    Each holds one passage of at most ``sample_chars`` characters, from anywhere
    in the text, of at most ``per_language`` different texts, those with the
    smallest hashes: a bounded, repeatable sample. Rows without a text or label
    are left out.
    """
    labelled = docs.where("lang is not null and trim(text) != ''").select("text", "lang", F.xxhash64("text").alias("mix"))
    # Only hashes below a share that holds some four times the sample are shuffled, so no language fills a task.
    # The shares are one row per language, as the result is.
    shares = labelled.groupBy("lang").agg((4 * per_language / F.approx_count_distinct("mix")).alias("share"))
    length = F.lit(sample_chars)
    start = F.pmod("mix", F.greatest(F.length("text") - length, F.lit(0)) + 1).cast("int") + 1
    rows = (labelled.join(F.broadcast(shares), "lang").where(F.col("mix") / 2.0 ** 64 + 0.5 <= F.col("share"))
            .select("lang", "mix", F.col("text").substr(start, length).alias("piece")).dropDuplicates(["lang", "mix"])
            .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("mix")))
            .where(F.col("n") <= per_language).collect())
    pieces: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        pieces.setdefault(row["lang"], []).append(row["piece"])
    return {lang: letters("\n".join(dict.fromkeys(texts))) for lang, texts in pieces.items()}


class Compressors:
    def __init__(self, samples: dict[str, bytes], level: int = 6):
        import regex
        import zstandard as zstd

        self.langs = sorted(samples)
        self.letter = regex.compile(r"\p{L}")
        self.ways = []
        for lang in self.langs:
            content = zstd.ZstdCompressionDict(samples[lang], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.ways.append(zstd.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False).compress)

    def identify(self, text: str | None, least_margin: float) -> tuple[str, float, float, bool]:
        """Language, score, margin and whether the text is rejected.

        The margin is the runner-up's size over the smallest, less 1. The score
        is the language's share of weights that halve with every 1 % of size.
        """
        if not self.langs or not text or not self.letter.search(text):
            return UNKNOWN, 0.0, 0.0, True
        raw = letters(text)
        chunks = [raw[i:i + CHUNK] for i in range(0, len(raw), CHUNK)]
        sizes = np.array([sum(len(way(c)) for c in chunks) for way in self.ways], float)
        over = sizes / sizes.min() - 1
        best = int(np.argmin(sizes))
        margin = float(np.partition(over, 1)[1]) if len(over) > 1 else 1.0
        return self.langs[best], float(1 / np.exp2(-100 * over).sum()), margin, margin < least_margin


def identify(text: Column, samples: dict[str, bytes], least_margin: float = 0.005) -> Column:
    """A struct (``RESULT``) for each whole text; texts that are null or have no letter are ``und`` and rejected."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ways = Compressors(samples)
        for batch in batches:
            yield pd.DataFrame([ways.identify(t, least_margin) for t in batch],
                               columns=["lang", "score", "margin", "rejected"])

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, RESULT)(text)


def with_language(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.005, text: str = "text") -> DataFrame:
    """``row`` (the whole input row) and ``found``, the struct that ``identify`` gives."""
    return docs.select(whole_row(docs), identify(F.col(f"`{text}`"), samples, least_margin).alias("found"))
