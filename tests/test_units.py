"""Known answers on small rows built here, odd rows (nulls, NaN, padding) included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.functions import exprs as X
from loanlens.functions.distributions import chi2_sf, f_sf, t_two_sided
from loanlens.operators import cleaning as C
from loanlens.operators.quantiles import exact_quantile_scalars
from loanlens.operators.ranks import value_ranks
from loanlens.plans import hypothesis as H


def test_standardize_text(spark):
    df = spark.createDataFrame([(" sELF-employed\t",), (" LOW",), ("Rentner",), ("a1b",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(X.standardize_text("s")).collect()]
    assert got == ["Self-Employed", "Low", "Rentner", "A1B", None, ""]


def test_round_half_even_matches_numpy(spark):
    vals = [0.125, 2.675, 1.005, 833.335, -0.5, 1234.5678]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(X.round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


def test_dedup_keeps_first_row(spark):
    df = spark.createDataFrame([(2, "C1", 5.0), (1, "C1", float("nan")), (3, "c1", 1.0)],
                               "row_id long, customer_id string, income double")
    got = sorted(tuple(r) for r in C.dedup_first(df).collect())
    assert got[0][0] == 1 and math.isnan(got[0][2]) and got[1] == (3, "c1", 1.0)


def test_median_fill_and_truncate(spark):
    df = spark.createDataFrame([(650.0,), (653.0,), (None,)], "credit_score double")
    med = C.column_medians(df, ["credit_score"])
    assert med["credit_score"] == 651.5
    out = C.cast_ints(C.impute(df, med), ["credit_score"]).collect()
    assert sorted(r[0] for r in out) == [650, 651, 653]


def test_sequential_trim(spark):
    df = spark.createDataFrame([(float(i), float(i)) for i in range(1, 102)], "income double, loan_amount double")
    kept, steps = C.trim_quantiles(df)
    assert kept.count() == 97
    assert (steps[0].lower, steps[0].upper) == (2.0, 100.0)
    assert (steps[1].lower, steps[1].upper) == (2.98, 99.02)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=5000), np.full(3000, 0.25), [np.nan] * 10])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    q = exact_quantile_scalars(df, ["x"], [0.01, 0.25, 0.5, 0.99])["x"]
    clean = vals[~np.isnan(vals)]
    for p in (0.01, 0.25, 0.5, 0.99):
        assert q[p] == pytest.approx(float(np.quantile(clean, p)), abs=1e-12)


def test_exact_quantiles_refine_large_brackets(spark, monkeypatch):
    from loanlens.operators import quantiles as Q
    vals = [float(i % 997) * 1.5 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    res = Q.exact_quantiles(df, ["x"], [0.3, 0.77])[("x",)]
    assert res[0.3] == pytest.approx(float(np.quantile(vals, 0.3)))
    assert res[0.77] == pytest.approx(float(np.quantile(vals, 0.77)))


def test_mid_ranks(spark):
    df = spark.createDataFrame([(v,) for v in [3.0, 1.0, 3.0, 2.0, 3.0, None]], "v double")
    got = {r["value"]: r["midrank"] for r in value_ranks(df, "v").collect()}
    assert got == {1.0: 1.0, 2.0: 2.0, 3.0: 4.0}


def test_statistics_known_answers(spark):
    rows = [(float(v), g) for g, vals in (("A", (1, 2, 3)), ("B", (2, 4, 6)), ("C", (5, 7, 12))) for v in vals]
    df = spark.createDataFrame(rows, "x double, g string")
    t = H.pooled_t(df, "x", "g", "A", "C")
    assert t["t"] == pytest.approx(-2.777460, abs=1e-6) and t["p"] == pytest.approx(0.049948, abs=1e-6)
    a = H.one_way_anova(df, "x", "g")
    assert a["F"] == pytest.approx(4.666667, abs=1e-6) and a["p"] == pytest.approx(0.059916, abs=1e-6)
    lv = H.levene(df, "x", "g")
    assert lv["F"] == pytest.approx(0.791667, abs=1e-6) and lv["p"] == pytest.approx(0.495306, abs=1e-6)
    kw = H.kruskal(df, "x", "g")
    assert kw["H"] == pytest.approx(5.400560, abs=1e-6) and kw["p"] == pytest.approx(0.067187, abs=1e-6)
    mw = H.mann_whitney(df, "x", "g", "A", "B", "two-sided")
    assert mw["u"] == 1.5 and mw["p"] == pytest.approx(0.268286, abs=1e-6)
    coded = df.withColumn("c", F.when(F.col("g") == "A", 0).when(F.col("g") == "B", 1).otherwise(2))
    assert H.pearson(coded, "x", "c")["r"] == pytest.approx(0.766131, abs=1e-6)
    assert H.spearman(coded, "x", "c")["rho"] == pytest.approx(0.820347, abs=1e-6)
    assert H.vif(coded, ["x", "c"])[0][1] == pytest.approx(2.421053, abs=1e-6)
    ct = spark.createDataFrame([("r1", "c1")] * 30 + [("r1", "c2")] * 15 + [("r1", "c3")] * 5 +
                               [("r2", "c1")] * 10 + [("r2", "c2")] * 15 + [("r2", "c3")] * 25, "a string, b string")
    chi = H.chi_square(ct, "a", "b")
    assert chi["stat"] == pytest.approx(23.333333, abs=1e-6) and chi["p"] == pytest.approx(8.574939e-06, rel=1e-5)


def test_distribution_tails():
    assert t_two_sided(0.0, 10) == pytest.approx(1.0)
    assert f_sf(1.0, 5, 5) == pytest.approx(0.5)
    assert chi2_sf(2.0, 2) == pytest.approx(math.exp(-1.0))


def test_shapiro_wilk_on_normal_and_skewed():
    rng = np.random.default_rng(1)
    w, p = H.shapiro_wilk(rng.normal(size=200))
    assert 0.97 < w <= 1 and p > 0.01
    w2, p2 = H.shapiro_wilk(rng.exponential(size=200))
    assert w2 < 0.95 and p2 < 1e-6
    assert H.shapiro_wilk([1.0, 1.0, 1.0]) == (None, None)


def test_ols_summary_matches_numpy(spark):
    rng = np.random.default_rng(11)
    rows = [(i, float(i % 7), float(rng.normal())) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, x double, e double").selectExpr("row_id", "x", "2 * x + e AS y")
    out = {(a, b): v for a, b, v in H.ols_summary_of(df, "y", ["x"])}
    X_ = np.array([[1.0, r[1]] for r in rows])
    y = np.array([2 * r[1] + r[2] for r in rows])
    beta = np.linalg.lstsq(X_, y, rcond=None)[0]
    res = y - X_ @ beta
    assert out[("coef", "x")] == pytest.approx(beta[1], rel=1e-9)
    assert out[("coef", "const")] == pytest.approx(beta[0], rel=1e-9)
    assert out[("residuals", "durbin_watson")] == pytest.approx((np.diff(res) ** 2).sum() / (res ** 2).sum(), rel=1e-9)
    assert out[("fit", "r_squared")] == pytest.approx(1 - (res ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_status_codes(spark):
    from loanlens.plans import applications as A
    df = spark.createDataFrame([("b",), ("zz",), (None,), ("a",)], "employment_status string")
    joined = {r[0]: r[1] for r in A.with_status_code(df, ["a", "b", "c"]).collect()}
    assert joined == {"a": 0, "b": 1, "zz": None, None: None}


def test_exact_quantiles_with_a_hot_value(spark, monkeypatch):
    from loanlens.operators import quantiles as Q
    # a third of the rows share one value, made up for the test
    vals = [7.0] * 3000 + [float(i) for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    res = Q.exact_quantiles(df, ["x"], [0.1, 0.5, 0.9])[("x",)]
    for p in (0.1, 0.5, 0.9):
        assert res[p] == pytest.approx(float(np.quantile(vals, p)))
