"""Count the tokens of whole texts with array merges instead of a tokenizer loop.

The merge table of a byte-pair vocabulary is applied to many words at once.
All words lie one after another in a flat array of symbols. In each step every
word finds its pair of lowest rank and joins all its occurrences; words without
a known pair leave the array. What survives is counted. Distinct words are
merged once and looked up for every later occurrence.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.encoder import byte_letters, in_slices
from loanlens.llm.tables import whole_row

NONE = np.iinfo(np.int64).max


class WordMerger:
    """Tokens per word for a vocabulary file whose words end in a suffix."""

    def __init__(self, path: str, limit: int = 300_000):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, joined = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64).T
        self.size = max(vocab.values()) + 1
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys, self.joined = keys[self.order], joined
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int64)
        self.final = np.array([vocab[x + suffix] for x in letters], np.int64)
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                                        if p["type"] == "Split"))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.limit = limit
        self.known: dict[str, int] = {"": 0}

    def merged_counts(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each (non-empty) word once no known pair remains."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts, active = lengths.copy(), np.arange(len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[raw[ends]]
        word = np.repeat(active, lengths)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.order[at], NONE)
            rank = np.append(rank, NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            join = (rank == lowest) & (rank != NONE)
            # In a run of overlapping pairs (a a a) the first, third, ... are joined.
            place = np.arange(len(join))
            begins = join & ~np.append(False, join[:-1])
            join &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            chosen = np.flatnonzero(join)
            symbols[chosen] = self.joined[rank[chosen]]
            keep = lowest != NONE
            keep[chosen + 1] = False
            done = lowest == NONE
            finished, left = np.unique(word[done], return_counts=True)
            counts[finished] = left
            symbols, word = symbols[keep], word[keep]
        if len(word):
            counts[word] = 1
        return counts

    def _learn(self, pieces: list[str]) -> None:
        words = [self.words.findall(self.normalize(p)) for p in pieces]
        distinct = list({w for found in words for w in found})
        tokens = dict(zip(distinct, self.merged_counts([w.encode() for w in distinct]).tolist())) if distinct else {}
        for piece, found in zip(pieces, words):
            self.known[piece] = sum(map(tokens.__getitem__, found))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; special strings count as one token, a null text has none."""
        parts, extra = [], []
        for text in texts:
            found = self.special.split(text or "")
            parts.append([piece for part in found for piece in part.split(" ")])
            extra.append(len(found) - 1)
        if len(self.known) > self.limit:
            self.known = {"": 0}
        new = list(set().union(*parts).difference(self.known)) if parts else []
        for i in range(0, len(new), 50_000):
            self._learn(new[i:i + 50_000])
        find = self.known.__getitem__
        return [sum(map(find, pieces)) + more for pieces, more in zip(parts, extra)]


def token_counts(text: Column, tokenizer: str) -> Column:
    """Tokens of ``text`` (long) by the vocabulary file ``tokenizer``, which every executor can read."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = WordMerger(tokenizer)
        for batch in batches:
            texts = batch.tolist()
            counts = [n for a, b in in_slices(texts) for n in merger.count(texts[a:b])]
            yield pd.Series(counts, dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """``row`` (the whole input row), ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``; a null text has 0 of each."""
    column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return (docs.select(whole_row(docs), F.octet_length(column).cast("long").alias("n_bytes"),
                        token_counts(column, tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
