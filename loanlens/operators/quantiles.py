"""Exact quantiles that never gather a column into one task.

Spark's exact ``percentile`` keeps every value of a group in one buffer, which
does not survive money columns at scale. Instead, for each wanted order
statistic:

1. ``percentile_approx`` (one pass, mergeable sketch) gives a bracket of
   values that should contain the wanted rank;
2. rows in the bracket are counted per distinct value, so tied values cost one
   row, and those between two brackets are counted together;
3. running counts over the distinct values, taken in range buckets, give the
   value at the wanted rank.

Should a sketch miss, the same steps run with the column's whole range.

Percentiles interpolate linearly at position ``p * (n - 1)`` between the two
neighbouring order statistics, like NumPy's default and DuckDB's
``quantile_cont``. Group keys (``by``) must be low-cardinality, such as risk
tiers: per-group metadata is brought to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.ranks import prefix_sums

SKETCH_ACCURACY = 10000
SKETCH_MARGIN = 3.0 / SKETCH_ACCURACY


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, x) with one row per non-null, non-NaN value."""
    kv = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("kv")
    out = df.select(*by, kv).select(*by, "kv.column_name", "kv.x")
    return out.filter(F.col("x").isNotNull() & ~F.isnan("x"))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Inner join on ``keys`` treating null keys as equal (a null group is a
    group too), plus plain equality on ``extra`` columns."""
    renamed = right
    for k in [*keys, *extra]:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    cond += [left[k] == renamed[f"_r_{k}"] for k in extra]
    return left.join(renamed, on=cond).drop(*[f"_r_{k}" for k in [*keys, *extra]])


def _key_tuple(row, keys):
    return tuple(row[k] for k in keys)


def sketch_probabilities(sketch_probs: dict) -> list[float]:
    """The sketch probabilities bracketing each target probability."""
    m = SKETCH_MARGIN
    return sorted({min(1.0, max(0.0, p + d)) for p in sketch_probs.values() for d in (-m, m)})


def order_statistics(long: DataFrame, keys: Sequence[str], targets: dict, sketch_probs: dict, bounds: dict,
                     approx: dict | None = None) -> dict:
    """Exact values at 0-based ranks.

    ``targets`` maps (key, tid) to a list of ranks that share one bracket;
    ``sketch_probs`` maps tid to the probability the ranks sit near;
    ``bounds`` maps key to (min, max). ``approx`` (key to {p: value}) may carry
    sketch values already computed for ``sketch_probabilities(sketch_probs)``.
    Returns {(key, rank): value}.
    """
    spark, keys = long.sparkSession, list(keys)
    if not targets:
        return {}
    if approx is None:
        probs = sketch_probabilities(sketch_probs)
        sketch = long.groupBy(*keys).agg(F.percentile_approx("x", probs, SKETCH_ACCURACY).alias("q")).collect()
        approx = {_key_tuple(r, keys): dict(zip(probs, r["q"])) for r in sketch}
    near = lambda key, tid, side: approx[key][min(1.0, max(0.0, sketch_probs[tid] + side * SKETCH_MARGIN))]
    brackets = {(key, tid): (near(key, tid, -1), near(key, tid, 1)) for key, tid in targets}
    key_fields = [f for k in keys for f in long.schema.fields if f.name == k]
    frame_schema = T.StructType([*key_fields, T.StructField("target", T.IntegerType()),
                                 T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
                                 T.StructField("after", T.DoubleType())])
    out = {}
    while brackets:
        # Brackets of one key that overlap are searched as one, so that each value counts once.
        spans, span_of = [], {}
        for key, tid in sorted(brackets, key=lambda t: brackets[t]):
            lo, hi = map(float, brackets[key, tid])
            last = next((i for i in reversed(range(len(spans))) if spans[i][0] == key), None)
            if last is not None and lo <= spans[last][2]:
                spans[last][2] = max(hi, spans[last][2])
            else:
                spans.append([key, lo, hi, None if last is None else spans[last][2]])
                last = len(spans) - 1
            span_of[key, tid] = last
        frame = spark.createDataFrame([(*key, i, lo, hi, after) for i, (key, lo, hi, after) in enumerate(spans)], frame_schema)
        # One row per span and distinct value; a null value stands for all rows between the span and the one before.
        counts = (join_on_keys(long, F.broadcast(frame), keys).where("x <= hi and (after is null or x > after)")
                  .groupBy("target", F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("x"))
                  .agg(F.count(F.lit(1)).alias("t")).persist())
        sizes = {r["target"]: r for r in counts.groupBy("target").agg(
            F.sum("t").alias("all"), F.sum(F.when(F.col("x").isNull(), F.col("t"))).alias("between")).collect()}
        below, upto = {}, {}
        for i, (key, *_) in enumerate(spans):
            size = sizes.get(i) or {"all": 0, "between": 0}
            below[i] = upto.get(key, 0) + (size["between"] or 0)
            upto[key] = upto.get(key, 0) + size["all"]
        wanted = spark.createDataFrame(
            sorted({(span_of[t], int(rank), int(rank - below[span_of[t]])) for t in brackets for rank in targets[t]}),
            "of_target int, rank long, place long")
        ranked = prefix_sums(counts.where("x is not null"), "x", ["t"], ["target"])
        found = ranked.join(F.broadcast(wanted), (F.col("target") == F.col("of_target")) & (F.col("place") >= F.col("t_below"))
                            & (F.col("place") < F.col("t_below") + F.col("t"))).select("target", "rank", "x").collect()
        counts.unpersist()
        values = {(r["target"], r["rank"]): r["x"] for r in found}
        missed = {}
        for target, i in span_of.items():
            if all((i, rank) in values for rank in targets[target]):
                out.update({(target[0], rank): values[i, rank] for rank in targets[target]})
            elif brackets[target] != bounds[target[0]]:
                missed[target] = bounds[target[0]]
            else:
                raise ValueError(f"No value at ranks {targets[target]} of {target[0]}")
        brackets = missed
    return out


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Iterable[float],
                    by: Sequence[str] = ()) -> dict:
    """Linearly interpolated quantiles per (by..., column).

    Returns {(by values..., column_name): {"n": count, p: value, ...}}; a
    column without values has only ``n`` = 0.
    """
    probs = list(probs)
    keys = [*by, "column_name"]
    long = long_values(df, cols, by)
    sketch_probs = {i: p for i, p in enumerate(probs)}
    sk = sketch_probabilities(sketch_probs)
    meta = long.groupBy(*keys).agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                                   F.percentile_approx("x", sk, SKETCH_ACCURACY).alias("q")).collect()
    out = {}
    targets, bounds, approx = {}, {}, {}
    for r in meta:
        key = _key_tuple(r, keys)
        n = r["n"]
        out[key] = {"n": n}
        bounds[key] = (r["lo"], r["hi"])
        approx[key] = dict(zip(sk, r["q"]))
        for tid, p in sketch_probs.items():
            pos = p * (n - 1)
            targets[(key, tid)] = sorted({math.floor(pos), math.ceil(pos)})
    values = order_statistics(long, keys, targets, sketch_probs, bounds, approx=approx)
    for (key, tid), _ in targets.items():
        n = out[key]["n"]
        p = sketch_probs[tid]
        pos = p * (n - 1)
        lo_v = values[(key, math.floor(pos))]
        hi_v = values[(key, math.ceil(pos))]
        out[key][p] = lo_v + (hi_v - lo_v) * (pos - math.floor(pos))
    return out


def exact_quantile_scalars(df: DataFrame, cols: Sequence[str], probs: Iterable[float]) -> dict:
    """{column: {p: value}} for a whole table (no grouping); None when empty."""
    probs = list(probs)
    res = exact_quantiles(df, cols, probs)
    out = {}
    for c in cols:
        entry = res.get((c,), {"n": 0})
        out[c] = {p: entry.get(p) for p in probs}
        out[c]["n"] = entry["n"]
    return out


def approx_quantile_scalars(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                            accuracy: int) -> dict:
    """Sketch quantiles: each is an actual value whose rank error is at most n / accuracy."""
    long = long_values(df, cols)
    rows = long.groupBy("column_name").agg(
        F.percentile_approx("x", list(probs), accuracy).alias("q")).collect()
    out = {c: {p: None for p in probs} for c in cols}
    for r in rows:
        out[r["column_name"]] = dict(zip(probs, r["q"]))
    return out
