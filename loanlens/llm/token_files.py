"""Token ids of documents as flat binary files, and reading them back.

A data set is a folder of parts in ascending document order. Each part has
three files: ``.tokens`` (unsigned 16- or 32-bit ids, one document after
another), ``.offsets`` (unsigned 64-bit, where each document starts, and the
end) and ``.docs`` (64-bit document ids). All are little-endian and have no
header, so a trainer can map them into memory. A table of the parts, ``parts``,
names the files and gives each part's base: the tokens and documents before it,
which are prefix sums over the parts.

Part files carry a random name and count only once the table names them, so a
task that runs twice does no harm.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.encoder import TextEncoder, in_slices

NO_ID = np.iinfo(np.int64).min  # stands for a null document id
PART_SCHEMA = "part int, name string, n_docs long, n_tokens long"


def _files(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped where the folder is mounted, else read."""
    from pyarrow import fs

    system, root = _files(folder)
    path = posixpath.join(root, name)
    if not system.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, wide: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into ``folder``, a new folder that all executors share.

    Ids come from the ``tokenizers`` file ``tokenizer`` and take 16 bits, or 32
    if ``wide``; ``end_id`` closes each document. A null or empty text is its
    end id alone. Null document ids come first, repeated ones side by side.
    Returns the table of parts.
    """
    spark = docs.sparkSession
    end = np.array([end_id], "<u4").tobytes()
    dtype = "<u4" if wide else "<u2"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encoder = TaskContext.get().partitionId(), None
        system, root = _files(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        path = posixpath.join(root, name)
        n_docs = n_tokens = 0
        for batch in batches:
            if encoder is None:
                encoder = TextEncoder(tokenizer)
                tokens, offsets, ids = (system.open_output_stream(f"{path}.{kind}") for kind in ("tokens", "offsets", "docs"))
            texts = batch["text"].tolist()
            for a, b in in_slices(texts):
                encoded = [t + end for t in encoder.encode(texts[a:b])]
                sizes = np.fromiter(map(len, encoded), np.int64, b - a) // 4
                flat = np.frombuffer(b"".join(encoded), "<u4")
                if not wide and flat.max(initial=0) > 0xFFFF:
                    raise ValueError("This vocabulary needs wide=True: an id takes more than 16 bits.")
                tokens.write(flat.astype(dtype).tobytes())
                offsets.write((n_tokens + np.cumsum(sizes) - sizes).astype("<u8").tobytes())
                n_tokens += int(sizes.sum())
            ids.write(batch["doc_id"].fillna(NO_ID).astype("<i8").to_numpy().tobytes())
            n_docs += len(batch)
        if encoder is not None:
            offsets.write(np.array([n_tokens], "<u8").tobytes())
            for file in (tokens, offsets, ids):
                file.close()
            yield pd.DataFrame([(part, name, n_docs, n_tokens)], columns=["part", "name", "n_docs", "n_tokens"])

    _files(folder)[0].create_dir(_files(folder)[1], recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    made = posixpath.join(folder, "made")
    ordered.mapInPandas(run, PART_SCHEMA).write.parquet(made)
    # One row per part: a small table, whatever the parts hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(PART_SCHEMA).parquet(made).select(
        "*", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in ("n_docs", "n_tokens")])
    parts.write.parquet(posixpath.join(folder, "parts"))
    return parts_of(spark, folder)


def parts_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, "parts"))


def read(spark: SparkSession, folder: str, wide: bool = False, tokens_per_batch: int = 1 << 21) -> DataFrame:
    """One row per document of a written folder: doc_id, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids`` (binary, unsigned 32-bit little-endian)."""
    dtype = "<u4" if wide else "<u2"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, base in zip(batch["name"], batch["n_tokens_before"]):
                tokens = _mapped(folder, f"{name}.tokens", dtype)
                offsets = _mapped(folder, f"{name}.offsets", "<u8").astype(np.int64)
                docs = _mapped(folder, f"{name}.docs", "<i8")
                a = 0
                while a < len(docs):
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + tokens_per_batch, "right")) - 1)
                    b = min(b, len(docs))
                    yield pd.DataFrame({
                        "doc_id": pd.array(docs[a:b], "Int64").copy(), "start": base + offsets[a:b],
                        "n_tokens": np.diff(offsets[a:b + 1]),
                        "ids": [tokens[i:j].astype("<u4").tobytes() for i, j in zip(offsets[a:b], offsets[a + 1:b + 1])],
                    }).assign(doc_id=lambda x: x["doc_id"].mask(x["doc_id"] == NO_ID))
                    a = b

    parts = parts_of(spark, folder)
    return (parts.repartition(max(1, parts.count()), "part")
            .mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary"))
