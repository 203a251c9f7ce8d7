"""Checks for queries without a DuckDB statement: exact round trips,
brute-force comparisons and invariants."""

import csv
import io
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.plans import modeling, profiling, quality
from loanlens.plans.applications import latest_applications
from loanlens.plans.common import clean_table
from loanlens.sources.tables import read_applications


def test_stratified_split_quotas(spark, small_dir):
    split = modeling.stratified_split(spark, small_dir).toPandas()
    assert split["row_id"].is_unique
    for _, g in split.groupby("label"):
        assert (g["split"] == "test").sum() == int(np.floor(0.2 * len(g) + 0.5))
    again = modeling.stratified_split(spark, small_dir).toPandas()
    assert set(again[again.split == "test"].row_id) == set(split[split.split == "test"].row_id)


def test_segment_points_bounded_and_repeatable(spark, small_dir):
    pts = profiling.segment_points(spark, small_dir, k=50).toPandas()
    assert pts.groupby("risk_label").size().max() <= 50
    again = profiling.segment_points(spark, small_dir, k=50).toPandas()
    assert set(pts.row_id) == set(again.row_id)
    clean = clean_table(spark, small_dir).select("row_id", "credit_score", "income").toPandas().set_index("row_id")
    assert (clean.loc[pts.row_id, "income"].to_numpy() == pts.income.to_numpy()).all()


def test_approx_bounds_within_rank_error(spark, sf_dir):
    exact = {r.column_name: r for r in quality.trim_income_loan_quantiles(spark, sf_dir).collect()}
    approx = {r.column_name: r for r in quality.approx_trim_bounds(spark, sf_dir).collect()}
    filled = profiling.clean_table(spark, sf_dir)
    assert filled is not None
    r = approx["income"]
    assert r.rows_in == exact["income"].rows_in
    vals = np.sort(np.array([x[0] for x in clean_build_rows(spark, sf_dir)]))
    n = len(vals)
    for value, p in ((r.lower, 0.01), (r.upper, 0.99)):
        left, right = np.searchsorted(vals, value, "left"), np.searchsorted(vals, value, "right")
        assert left - 0.001 * n - 1 <= p * n <= right + 0.001 * n + 1


def clean_build_rows(spark, base):
    from loanlens.plans.common import clean_build
    return clean_build(spark, base).filled.select("income").collect()


def test_approx_describe_within_rank_error(spark, small_dir):
    exact = {r.column_name: r for r in profiling.describe_numeric(spark, small_dir).collect()}
    approx = {r.column_name: r for r in profiling.approx_describe_numeric(spark, small_dir).collect()}
    clean = clean_table(spark, small_dir).toPandas()
    for col, row in approx.items():
        vals = np.sort(clean[col].dropna().to_numpy(dtype=float))
        n = len(vals)
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (col, p)
        assert row["count"] == exact[col]["count"]


def test_volume_stream_equals_batch(spark, small_dir):
    from loanlens.streaming import volume_stream as V
    apps = read_applications(spark, small_dir)
    home = tempfile.mkdtemp(prefix="volume-")
    src, table, ckpt = (os.path.join(home, x) for x in ("in", "t", "c"))
    us = F.unix_micros("received_at")
    mid = apps.select(us.alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    for part in (us >= mid, us < mid):          # the later arrivals first, so the second file is months late
        apps.filter(part).coalesce(1).write.mode("append").parquet(src)
        V.start_volume_stream(spark, src, table, ckpt).awaitTermination()
    from loanlens.sources import store
    streamed = V.volume_by_day(spark, store.latest_committed(spark, table))
    batch = V.daily_counts(apps)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_kmeans_runs_until_its_centres_rest(spark, small_dir):
    costs = [r.inertia for r in modeling.kmeans_elbow(spark, small_dir, ks=(2, 4), starts=2).collect()]
    assert 0 < costs[1] < costs[0]
    data = modeling._z_vectors(spark, small_dir).persist()
    model = modeling._kmeans(data, 3, seed=1)
    members = model.transform(data).toPandas()
    for cluster, rows in members.groupby("prediction"):
        assert np.allclose(np.mean([v.toArray() for v in rows.zv], axis=0), model.clusterCenters()[cluster], atol=1e-6)
