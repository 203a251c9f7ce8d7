"""Pack documents into training sequences of one length with hardly any padding.

Every document is cut into full sequences and a rest. Rests are placed online
by the sum-of-squares rule: an array counts the open sequences at each fill
level, and a rest goes where the sum of the squared counts grows least. That
keeps all levels about equally common, so a rest of any length soon finds a
sequence that it fills exactly. What is still open at the end of a partition is
joined and cut anew; the last, shorter part becomes sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loanlens.llm.encoder import TextEncoder, in_slices

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


class Packer:
    """Places pieces (doc_id, start, ids as four bytes each, doc_tokens) into sequences of ``length`` ids.

    ``add`` and ``finish`` return rows of ``SCHEMA`` for the sequences that are
    complete. Open sequences are held back: a few for each fill level.
    """

    def __init__(self, length: int, first_id: int = 0):
        self.length = length
        self.next_id = first_id
        self.open: list[list[list[tuple]]] = [[] for _ in range(length)]
        self.counts = np.zeros(length + 1, np.int64)

    def _emit(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc, start, ids, total in pieces:
            n = len(ids) // 4
            rows.append((doc, start, n, ids, total, self.next_id, offset))
            offset += n
        self.next_id += 1
        return rows

    def _level(self, size: int) -> int:
        """The fill level to put a rest of ``size`` ids on; 0 opens a sequence."""
        counts, last = self.counts, self.length - size
        growth = 2 * counts[size:].copy() + 1  # of the level reached
        growth[last] = 0  # a full sequence leaves the array
        growth[1:] -= 2 * counts[1:last + 1] - 1  # of the level left
        growth[1:][counts[1:last + 1] == 0] = np.iinfo(np.int64).max
        return last - int(np.argmin(growth[::-1]))  # among equals the fullest

    def add(self, doc, ids: bytes) -> list[tuple]:
        total, width = len(ids) // 4, 4 * self.length
        rows = []
        full = len(ids) // width * width
        for at in range(0, full, width):
            rows += self._emit([(doc, at // 4, ids[at:at + width], total)])
        if full == len(ids):
            return rows
        rest = (doc, full // 4, ids[full:], total)
        size = total - full // 4
        level = self._level(size)
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        sequence.append(rest)
        if level + size == self.length:
            return rows + self._emit(sequence)
        self.open[level + size].append(sequence)
        self.counts[level + size] += 1
        return rows

    def finish(self) -> list[tuple]:
        left = [piece for level in reversed(self.open) for sequence in level for piece in sequence]
        total = sum(len(ids) // 4 for _, _, ids, _ in left)
        lengths = [self.length] * (total // self.length)
        lengths += [1 << b for b in range(self.length.bit_length(), -1, -1) if total % self.length >> b & 1]
        rows, left = [], left[::-1]
        for room in lengths:
            sequence = []
            while room:
                doc, start, ids, tokens = left.pop()
                if len(ids) > 4 * room:
                    left.append((doc, start + room, ids[4 * room:], tokens))
                    ids = ids[:4 * room]
                sequence.append((doc, start, ids, tokens))
                room -= len(ids) // 4
            rows += self._emit(sequence)
        return rows


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in their sequences, one row per piece (``SCHEMA``).

    ``tokenizer`` is a file of the ``tokenizers`` library that every executor
    can read; ``end_id`` closes each document. A null or empty text is its end
    id alone. Each partition packs its own documents as they stream through,
    so nothing is shuffled; ``sequence_id`` is unique over all partitions, with
    gaps between them. Repeated rows are packed as often as they occur.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        as_frame = lambda rows: pd.DataFrame(rows, columns=COLUMNS).astype({"doc_id": "Int64"})
        for batch in batches:
            texts = batch["text"].tolist()
            ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for a, b in in_slices(texts):
                rows = []
                for doc, tokens in zip(ids[a:b], encoder.encode(texts[a:b])):
                    rows += packer.add(doc, tokens + end)
                yield as_frame(rows)
        yield as_frame(packer.finish())

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)
