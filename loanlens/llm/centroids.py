"""K-means in whole numbers, with a progressive search for the nearest centroid.

Vectors become whole numbers, so every sum and distance is exact and a run gives
the same result on any cluster. A Walsh-Hadamard transform turns them into
coefficients that run from coarse to fine. It keeps distances up to a constant
factor, so the search adds up squared differences of coefficients, coarse ones
first. A centroid whose partial sum already exceeds the full distance to another
one is strictly worse and leaves the search. The others are finished over all
coefficients. The transform is linear, so a cluster's mean follows from the sum
of its coefficients; the vectors themselves are read only once.

A round sends one row of sums per cluster and task through the shuffle, and one
per cluster to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
LARGEST = 2 ** 40  # of a whole component; no distance between larger ones fits a long, unless they are nearly equal
PLAIN = 2 ** 27  # below this coefficient, all sums of a search fit 64 bits
STEPS = (8, 16, 32)  # coefficients after which centroids may leave the search


def transform(dims: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows by their number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < dims:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(1))]


def exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as 64-bit integers, or as Python's unbounded ones if coefficients reach ``PLAIN``."""
    return values.astype(np.int64 if largest < PLAIN else object)


class Centroids:
    """Whole-number centroids and the search for the nearest one."""

    def __init__(self, components: list[list[int]]):
        self.components = components
        self.matrix = transform(len(components[0]))
        self.coefficients = np.array(components, object) @ self.matrix.T
        self.largest = int(np.abs(self.coefficients).max())

    def nearest(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; ties go to the smaller number."""
        dims = coefficients.shape[1]
        largest = max(self.largest, int(np.abs(coefficients).max(initial=0)))
        rows, centres = exact(coefficients, largest), exact(self.coefficients, largest)

        def added(row, centre, low, high):
            return ((rows[row, low:high] - centres[centre, low:high]) ** 2).sum(1)

        first = min(STEPS[0], dims)
        partial = np.stack([((rows[:, :first] - c[:first]) ** 2).sum(1) for c in centres], 1)
        # The full distance to the coarsely nearest centroid is the one to beat.
        best = partial.argmin(1)
        at = np.arange(len(rows))
        limit = partial[at, best] + added(at, best, first, dims)
        row, centre = np.nonzero((partial <= limit[:, None]).astype(bool))
        total = partial[row, centre]
        for low, high in zip([first, *STEPS[1:]], [*STEPS[1:], dims]):
            if low < high <= dims:
                total = total + added(row, centre, low, high)
                stays = (total <= limit[row]).astype(bool)
                row, centre, total = row[stays], centre[stays], total[stays]
        # Rows are in order, and the centroids of each too, so the first of the smallest wins.
        _, start, count = np.unique(row, return_index=True, return_counts=True)
        least = np.flatnonzero((total == np.repeat(np.minimum.reduceat(total, start), count)).astype(bool))
        chosen = least[np.unique(row[least], return_index=True)[1]]
        return centre[chosen], total[chosen] // dims  # the transform multiplies squared distances by ``dims``

    def moved(self, sums: dict[int, tuple[int, list[int]]]) -> "Centroids":
        """Each centroid at the floor of its rows' mean, from their number and summed coefficients."""
        components = list(self.components)
        for k, (count, total) in sums.items():
            whole = np.array(total, object) @ self.matrix // len(total)  # the transform's inverse
            components[k] = [int(x) // count for x in whole]
        return Centroids(components)


def rows_of(batch: pa.RecordBatch, column: str, dims: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def kept_vectors(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    """vec_id and ``coefficients`` of the vectors that take part."""
    usable = lambda x: x.isNotNull() & (F.abs(x) * scale < LARGEST)  # Spark ranks NaN above all numbers
    vectors = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        (F.size("vector") == dims) & F.forall("vector", lambda x: F.coalesce(usable(x), F.lit(False))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = transform(dims).T
        for batch in batches:
            whole = np.floor(scale * rows_of(batch, "vector", dims)).astype(np.int64)
            coefficients = pa.array((whole @ matrix).ravel())
            ends = pa.array(np.arange(0, len(coefficients) + 1, dims, np.int32))
            yield pa.record_batch([batch.column("vec_id"), pa.ListArray.from_arrays(ends, coefficients)],
                                  ["vec_id", "coefficients"])

    return vectors.mapInArrow(run, "vec_id long, coefficients array<long>")


def cluster(rows: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64, scale: int = 1024) -> DataFrame:
    """The cluster of every vector of ``rows`` (vec_id, embedding), with its squared distance (``RESULT``).

    Only vectors of ``dims`` finite components (a power of two) take part; each
    component x counts as floor(``scale`` * x), which must stay below 2^40 in
    size. Centroids start as the ``k`` vectors whose text ``seed:vec_id`` has
    the smallest SHA-256, in that order; rows without an id come last, and fewer
    vectors give fewer centroids. In each round every vector joins its nearest
    centroid, then every centroid that has vectors moves to the floor of their
    mean. A last search gives the result. Repeated rows count each time. A
    distance or sum that doesn't fit a long is null; a table without such
    vectors gives no rows.
    """
    spark = rows.sparkSession
    vectors = stored(kept_vectors(rows, dims, scale), "coefficients")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "coefficients").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    matrix = transform(dims)
    centroids = Centroids([[int(x) // dims for x in np.array(r["coefficients"], object) @ matrix] for r in first])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, object), np.zeros((k, dims), object)
        for batch in batches:
            own = rows_of(batch, "coefficients", dims)
            nearest, _ = now.nearest(own)
            for c in np.unique(nearest):
                member = own[nearest == c]
                # Halves of 32 bits, so that no sum of a batch overflows.
                high, low = member >> 32, member & 0xFFFFFFFF
                totals[c] += high.sum(0).astype(object) * 2 ** 32 + low.sum(0).astype(object)
                counts[c] += len(member)
        found = np.flatnonzero(counts)
        places = np.tile(np.arange(-1, dims), len(found))
        values = np.column_stack([counts[found], totals[found]]).ravel()
        yield pa.record_batch([pa.array(np.repeat(found, dims + 1), pa.int32()), pa.array(places, pa.int32()),
                               pa.array([str(v) for v in values])], ["cluster", "place", "value"])

    for _ in range(rounds):
        now = centroids
        total = (vectors.select("coefficients").mapInArrow(sums, "cluster int, place int, value string")
                 .groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
        found: dict[int, dict[int, int]] = {}
        for r in total.collect():  # k * (dims + 1) numbers
            found.setdefault(r["cluster"], {})[r["place"]] = int(r["value"])
        centroids = now.moved({c: (v[-1], [v[i] for i in range(dims)]) for c, v in found.items()})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = centroids.nearest(rows_of(batch, "coefficients", dims))
            fits = [int(d) if d < 2 ** 63 else None for d in distance] if distance.dtype == object else distance
            yield pa.record_batch([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(fits, pa.int64())],
                                  ["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    per_cluster = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    whole = sum(r["inertia"] or 0 for r in per_cluster)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.components]
    long = lambda x: int(x) if x is not None and x < 2 ** 63 else None
    facts = spark.createDataFrame([(r["cluster"], long(r["inertia"]), long(whole), digests[r["cluster"]]) for r in per_cluster],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(  # at most k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
