"""Running sums and mid-ranks over sorted distinct values, without a global window.

A window ordered over a whole table runs in one task. Here the distinct values
(already collapsed by a partial aggregation, so hot values cost nothing) are
cut into range buckets at sketch quantiles; running sums are taken within each
bucket and the bucket totals before it are added from a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000


def prefix_sums(df: DataFrame, order_col: str, value_cols: Sequence[str],
                keys: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """For each row of ``df`` (distinct in keys + order_col), add ``<v>_below``:
    the sum of ``v`` over rows of the same keys with a smaller ``order_col``.

    The number of range buckets follows the row count (about a million rows
    per bucket window), unless given.
    """
    keys = list(keys)

    def cut_points(b):
        probs = [i / b for i in range(1, b)]
        r = df.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(order_col, probs, max(1000, 10 * b)).alias("q")).first()
        return r["n"], r["q"] or []

    n, cuts = cut_points(buckets or MIN_BUCKETS)
    wanted = max(MIN_BUCKETS, -(-n // ROWS_PER_BUCKET))
    if buckets is None and wanted > MIN_BUCKETS:
        _, cuts = cut_points(wanted)
    splits = [float("-inf")] + sorted({float(c) for c in cuts}) + [float("inf")]
    if len(splits) < 3:
        bucketed = df.withColumn("_bucket", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol="_ord", outputCol="_bucket", handleInvalid="keep").transform(
            df.withColumn("_ord", F.col(order_col).cast("double"))).drop("_ord")
    totals = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_{v}_tot") for v in value_cols])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_{v}_tot").over(before), F.lit(0)).alias(f"_{v}_off") for v in value_cols])
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select("*", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(f"_{v}_loc")
                                   for v in value_cols])
    joined = local.join(offsets, on=[*keys, "_bucket"])
    return joined.select(*df.columns, *[(F.col(f"_{v}_off") + F.col(f"_{v}_loc")).alias(f"{v}_below")
                                        for v in value_cols])


def value_ranks(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values of ``col`` with tie count ``t``, rows ``below``
    and the mid-rank ``below + (t + 1) / 2`` (1-based), per ``keys``."""
    vc = (df.filter(F.col(col).isNotNull())
          .groupBy(*keys, F.col(col).cast("double").alias("value"))
          .agg(F.count(F.lit(1)).alias("t")))
    ranked = prefix_sums(vc, "value", ["t"], keys)
    return ranked.select(*keys, "value", "t", F.col("t_below").alias("below"),
                         (F.col("t_below") + (F.col("t") + 1) / 2.0).alias("midrank"))
