"""Near-duplicate vectors by cosine, found through low-dimensional blocks.

For vectors of length one, a cosine of at least ``least`` means a squared distance
of at most 2 - 2 * ``least``. A random rotation spreads that distance evenly over
all dimensions, which are then cut into blocks. Each block gets a share of the
squared distance in proportion to its dimensions. If two vectors exceeded that budget
in every block, they would exceed the whole. So all links are found by joining
each block on its own, over ranges: a grid puts each vector into the cell
that holds it and into those that its budget reaches. A cell gets only a few rounded
coordinates of each vector, which tell most vectors apart. The others meet in bundles,
where they are verified exactly, on the vectors as given. A link counts in the first
block that finds it.

Equal vectors are joined once. Cells with very many vectors are cut into parts that
meet pair by pair.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.components import components
from loanlens.llm.tables import stored
from loanlens.llm.vector_search import usable

SLACK = 1e-5  # of a budget, for coordinates kept in single precision
HALF = 64  # cells are numbered from -HALF to HALF - 1 in each dimension
STEPS = 32767  # coordinates are rounded to multiples of 1 / STEPS


def rotation(dims: int, seed: int) -> np.ndarray:
    """A random rotation; the same for the same arguments."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return turned * np.sign(np.diag(upper))


class Blocks:
    """The dimensions of rotated vectors cut into blocks of about ``width``, with their budgets and grid."""

    def __init__(self, dims: int, width: int, least: float):
        count = math.ceil(dims / width)
        self.starts = np.arange(count) * dims // count
        sizes = np.diff(np.append(self.starts, dims))
        self.dims, self.width, self.whole = dims, width, (2 - 2 * least) * (1 + SLACK) + 1e-12
        self.budget = (2 - 2 * least) * sizes / dims * (1 + SLACK) + 1e-12
        self.side = 2 / math.sqrt(dims)  # about two standard deviations of a coordinate
        self.ends = self.starts + sizes

    def cells(self, turned: np.ndarray, gridded: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Block, rows, cells and whether the cell holds the row: for each cell within reach of each row.

        The grid covers the first ``gridded`` dimensions of a block.
        """
        number = lambda x: np.clip(np.floor(x / self.side), -HALF, HALF - 1).astype(np.int64) + HALF
        for block, (start, end) in enumerate(zip(self.starts, self.ends)):
            reach = math.sqrt(self.budget[block]) * (1 + SLACK)
            row, cell, home = np.arange(len(turned)), np.zeros(len(turned), np.int64), np.ones(len(turned), bool)
            for d in range(start, min(end, start + gridded)):
                x = turned[row, d].astype(float)
                low, own, high = number(x - reach), number(x), number(x + reach)
                times = high - low + 1
                again = np.repeat(np.arange(len(row)), times)
                at = low[again] + np.arange(len(again)) - np.repeat(np.cumsum(times) - times, times)
                row, cell, home = row[again], cell[again] * 2 * HALF + at, home[again] & (at == own[again])
            yield block, row, cell, home

    def rounded(self, turned: np.ndarray, block: int) -> np.ndarray:
        """The coordinates in ``block``, then up to ``width`` of those that follow, for each rotated vector."""
        count = min(self.ends[block] - self.starts[block] + self.width, self.dims)
        return np.rint(turned[:, (self.starts[block] + np.arange(count)) % self.dims] * STEPS).astype(np.int16)

    def first(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first block in which each pair of rotated vectors keeps to the budget."""
        apart = np.add.reduceat((a.astype(float) - b.astype(float)) ** 2, self.starts, axis=1)
        return np.argmax(apart <= self.budget, axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by a power of two near their largest component, so that no square over- or underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(-1, keepdims=True))[1])


def digests(vectors: pd.Series) -> pd.Series:
    """A digest of each vector; None for a null one."""
    import xxhash

    # Adding zero removes negative zeros.
    return pd.Series([None if v is None else xxhash.xxh3_128_digest((v.astype(float) + 0.0).tobytes()) for v in vectors], dtype=object)


def rotated(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the rotated direction of each ``vector`` as ``turned``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = functools.cache(functools.partial(rotation, seed=seed))
        for batch in batches:
            units = [scaled(v.astype(float)) for v in batch["vector"]]
            yield batch.assign(turned=[(u / np.sqrt((u * u).sum()) @ turn(len(u))).astype(np.float32) for u in units])

    return rows.mapInPandas(run, T.StructType([*rows.schema, T.StructField("turned", T.ArrayType(T.FloatType()))]))


def kind(rows: DataFrame) -> str:
    return rows.schema["label"].dataType.simpleString()


def pieces(x: np.ndarray, home: np.ndarray, others: np.ndarray, reach: float, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``home`` in pieces of up to ``most`` rows of ``x``, each with those of ``others`` that may be within reach."""
    if len(home) > most:
        values = x[home]
        d = values.std(0).argmax()
        cut = np.median(values[:, d])
        low = values[:, d] <= cut
        if low.all():    # nothing tells these rows apart
            yield from ((home[at:at + most], others) for at in range(0, len(home), most))
            return
        yield from pieces(x, home[low], others[x[others, d] <= cut + reach], reach, most)
        yield from pieces(x, home[~low], others[x[others, d] >= cut - reach], reach, most)
    elif len(home) and len(others):
        yield home, others


def alike(blocks: Blocks, block: int, x: np.ndarray, home: np.ndarray, others: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bundles of rows of ``home`` and ``others`` that may link by this block, given rounded coordinates.

    Both are ascending. All others that a row of ``home`` may link to meet it in exactly one bundle each.
    """
    own = blocks.ends[block] - blocks.starts[block]
    error = math.sqrt(x.shape[1]) / STEPS
    reach, whole = math.sqrt(blocks.budget[block]) + error, math.sqrt(blocks.whole) + error

    def near(a: np.ndarray, b: np.ndarray, limit: float) -> np.ndarray:
        return (b * b).sum(1) - 2 * a @ b.T <= limit ** 2 + SLACK - (a * a).sum(1)[:, None]

    held: list = []
    for mine, theirs in pieces(x[:, :own], home, others, reach + SLACK, most):
        asks, answers = np.zeros(len(mine), bool), np.zeros(len(theirs), bool)
        for i in range(0, len(mine), 256):
            for j in range(0, len(theirs), 4096):
                some, rest = mine[i:i + 256], theirs[j:j + 4096]
                found = near(x[some, :own], x[rest, :own], reach)
                at = np.minimum(np.searchsorted(rest, some), len(rest) - 1)
                itself = np.flatnonzero(rest[at] == some)
                found[itself, at[itself]] = False
                a, b = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
                if len(a):
                    found = found[np.ix_(a, b)] & near(x[some[a]], x[rest[b]], whole)
                    asks[i + a[found.any(1)]] = answers[j + b[found.any(0)]] = True
        mine, theirs = mine[asks], theirs[answers]
        if len(theirs) > most:
            yield from ((mine, theirs[at:at + most]) for at in range(0, len(theirs), most))
        elif len(mine):
            held.append((mine, theirs))
            if sum(len(t) for _, t in held) > most:
                yield tuple(np.unique(np.concatenate(side)) for side in zip(*held))
                held = []
    if held:
        yield tuple(np.unique(np.concatenate(side)) for side in zip(*held))


def links(blocks: Blocks, block: int, group: pd.DataFrame, own: np.ndarray, others: np.ndarray, least: float) -> pd.DataFrame:
    """How many rows each of ``own`` links to among ``others`` by this block, and edges that join all linked rows."""
    vectors, turned = scaled(np.stack(group["vector"].to_numpy()).astype(float)), np.stack(group["turned"].to_numpy())
    nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    within = turned[:, blocks.starts[block]:blocks.ends[block]].astype(float)
    length = (within ** 2).sum(1)
    degree, group_of, linked = np.zeros(len(group), np.int64), np.arange(len(group)), np.zeros(len(group), bool)
    for at in range(0, len(own), 256):
        some = own[at:at + 256]
        apart = length[some][:, None] + length[others] - 2 * within[some] @ within[others].T
        a, b = np.nonzero(apart <= blocks.budget[block] + SLACK)
        a, b = some[a], others[b]
        for piece in range(0, len(a), 20_000):
            x, y = a[piece:piece + 20_000], b[piece:piece + 20_000]
            real = (x != y) & (cosines(vectors[x], vectors[y]) >= least)
            x, y = x[real], y[real]
            new = blocks.first(turned[x], turned[y]) == block
            x, y = x[new], y[new]
            np.add.at(degree, x, copies[y])
            linked[x] = linked[y] = True
            ends = np.flatnonzero(np.diff(x)) + 1
            for peers, s in zip(np.split(y, ends), x[np.append(0, ends)] if len(x) else ()):
                joined = np.unique(group_of[np.append(peers, s)])
                if len(joined) > 1:
                    group_of[np.isin(group_of, joined)] = joined[0]
    return pd.DataFrame({"a": nodes[linked], "b": nodes[group_of[linked]], "links": degree[linked]}).astype("int64")


def join(rows: DataFrame, least: float = 0.98, width: int = 8, volume: int = 4000, room: int = 50_000,
         seed: int = 11) -> DataFrame:
    """vec_id, ``n_links`` and ``component_id`` for each row of ``rows`` (vec_id, embedding, label).

    Two rows link if they have the same label and their cosine, in double
    precision, is at least ``least``. ``n_links`` counts the rows linked
    directly; ``component_id`` is the smallest vec_id reachable by links. Rows
    without a label, and vectors that are null, zero or not finite, link to
    nothing; nor do vectors of different lengths. Rows that share a vec_id count
    as one node of the graph, and a row without one gets the component of its
    copies, if any. Blocks have at most ``width`` dimensions (up to 8). A task
    searches about ``room`` vectors among as many others by rounded coordinates,
    and verifies about ``volume`` with as many others.
    """
    vector = F.col("embedding")
    if rows.schema["embedding"].dataType != T.ArrayType(T.FloatType()):
        vector = vector.cast("array<double>")
    given = rows.select(F.col("vec_id").cast("long"), "label", F.when(
        usable(vector.cast("array<double>")) & F.col("label").isNotNull(), vector).alias("vector")).withColumn(
        "digest", F.pandas_udf(digests, "binary")("vector"))
    distinct = stored(rotated(given.where("vec_id is not null and digest is not null").groupBy("label", "digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumns(
        {"dims": F.size("vector"), "id": F.monotonically_increasing_id()}), seed), "distinct-vectors")
    most = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    gridded = min(width, math.ceil(math.log2(max(1, most / room))))

    def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, own in batch.groupby("dims"):
                blocks = Blocks(dims, width, least)
                for at in range(0, len(own), 1000):
                    some = own.iloc[at:at + 1000]
                    turned = np.stack(some["turned"].to_numpy())
                    for block, row, cell, home in blocks.cells(turned, gridded):
                        near = np.array([r.tobytes() for r in blocks.rounded(turned, block)], object)
                        yield some[["label", "id", "dims"]].iloc[row].assign(block=block, cell=cell, home=home, near=near[row])

    cells = distinct.select("label", "id", "dims", "turned").mapInPandas(
        reached, f"label {kind(distinct)}, id long, dims int, block int, cell long, home boolean, near binary")
    keys = ["label", "dims", "block", "cell"]
    placed = cells.withColumns({"i": F.lit(0), "j": F.lit(0), "part": F.lit(0)})
    if gridded:
        crowded = cells.groupBy(keys).count().where(F.col("count") > room).select(
            *keys, F.ceil(F.col("count") / room).cast("int").alias("parts"))
        # In a crowded cell, part i of the vectors at home meets part j of all that reach it.
        parted = cells.join(F.broadcast(crowded), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
            "part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        each = F.sequence(F.lit(0), F.col("parts") - 1)
        asks = F.transform(each, lambda j: F.struct(F.col("part").alias("i"), j.alias("j")))
        answers = F.transform(each, lambda i: F.struct(i.alias("i"), F.col("part").alias("j")))
        placed = parted.withColumn("meets", F.explode(F.when(F.col("home"), F.array_union(asks, answers)).otherwise(answers))).select(
            *keys, "id", "home", "near", "meets.i", "meets.j", "part")

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, dims, block, _, i, j = key
        part, ids = group["part"].to_numpy(), group["id"].to_numpy()
        x = np.frombuffer(b"".join(group["near"]), np.int16).reshape(len(group), -1).astype(np.float32) / STEPS
        found = alike(Blocks(dims, width, least), block, x, np.flatnonzero(group["home"].to_numpy() & (part == i)),
                      np.flatnonzero(part == j), volume)
        bundles = [pd.DataFrame({"id": ids[rows], "dims": dims, "block": block, "bundle": "/".join(map(str, (*key, n))),
                                 "asks": np.isin(rows, mine), "answers": np.isin(rows, theirs)})
                   for n, (mine, theirs) in enumerate(found) for rows in [np.union1d(mine, theirs)]]
        return pd.concat(bundles) if bundles else pd.DataFrame(columns=["id", "dims", "block", "bundle", "asks", "answers"])

    bundled = stored(placed.groupBy(*keys, "i", "j").applyInPandas(
        search, "id long, dims int, block int, bundle string, asks boolean, answers boolean"), "bundles")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        dims, block, _ = key
        return links(Blocks(dims, width, least), block, group, np.flatnonzero(group["asks"]), np.flatnonzero(group["answers"]), least)

    found = stored(bundled.join(distinct.select("id", "node", "copies", "vector", "turned"), "id").groupBy(
        "dims", "block", "bundle").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    degrees = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = distinct.select("label", "digest", "node", "copies").join(
        components(found).withColumnRenamed("component", "component_id"), "node", "left").join(degrees, "node", "left").select(
        "label", "digest", F.coalesce("component_id", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return given.select("vec_id", "label", "digest").join(classes, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
