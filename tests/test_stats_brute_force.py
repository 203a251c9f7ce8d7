"""Hypothesis-test statistics on the clean table, recomputed by brute force
with pandas and NumPy on the collected rows."""

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import hypothesis as H
from loanlens.plans import modeling
from loanlens.plans.common import clean_table


@pytest.fixture(scope="module")
def clean(spark, sf_dir):
    return clean_table(spark, sf_dir).toPandas()


def _rows(df):
    return {tuple(r)[0]: r for r in df.collect()}


def test_t_and_anova(spark, sf_dir, clean):
    t = _rows(H.pooled_ttest_low_high(spark, sf_dir))
    a = _rows(H.anova_by_tier(spark, sf_dir))
    for col in ("credit_score", "income"):
        lo, hi = clean[clean.risk_label == "Low"][col], clean[clean.risk_label == "High"][col]
        sp2 = ((len(lo) - 1) * lo.var() + (len(hi) - 1) * hi.var()) / (len(lo) + len(hi) - 2)
        want = (lo.mean() - hi.mean()) / np.sqrt(sp2 * (1 / len(lo) + 1 / len(hi)))
        assert t[col]["statistic"] == pytest.approx(want, rel=1e-9)
        groups = [g[col].to_numpy(float) for _, g in clean.groupby("risk_label")]
        grand = clean[col].mean()
        ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        f = (ssb / (len(groups) - 1)) / (ssw / (len(clean) - len(groups)))
        assert a[col]["statistic"] == pytest.approx(f, rel=1e-9)


def test_rank_statistics(spark, sf_dir, clean):
    mw = _rows(H.mannwhitney_tests(spark, sf_dir))
    for col, first, second in (("credit_utilization", "Low", "High"), ("debt_to_income_ratio", "High", "Low")):
        two = clean[clean.risk_label.isin([first, second])]
        ranks = two[col].rank(method="average")
        r1 = ranks[two.risk_label == first].sum()
        n1 = (two.risk_label == first).sum()
        assert mw[col]["u"] == pytest.approx(r1 - n1 * (n1 + 1) / 2, rel=1e-12)
    kw = H.kruskal_repayment(spark, sf_dir).first()
    ranks = clean.repayment_history.rank(method="average")
    n = len(clean)
    h = 12 / (n * (n + 1)) * sum(ranks[g.index].sum() ** 2 / len(g) for _, g in clean.groupby("risk_label")) \
        - 3 * (n + 1)
    t = clean.repayment_history.value_counts().to_numpy(float)
    h /= 1 - (t ** 3 - t).sum() / (float(n) ** 3 - n)
    assert kw["statistic"] == pytest.approx(h, rel=1e-9)
    sp = {(r.x, r.y): r for r in H.spearman_tests(spark, sf_dir).collect()}
    for x, y in (("debt_to_income_ratio", "risk_score_numeric"), ("repayment_history", "num_defaults")):
        rho = clean[x].rank().corr(clean[y].rank())
        assert sp[(x, y)]["rho"] == pytest.approx(rho, rel=1e-9)


def test_levene_chi_square_pearson(spark, sf_dir, clean):
    lv = H.levene_by_tier(spark, sf_dir).first()
    z = (clean.credit_score - clean.groupby("risk_label").credit_score.transform("median")).abs()
    frame = pd.DataFrame({"z": z, "g": clean.risk_label})
    groups = [g.z.to_numpy(float) for _, g in frame.groupby("g")]
    ssb = sum(len(g) * (g.mean() - z.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    assert lv["statistic"] == pytest.approx((ssb / 2) / (ssw / (len(z) - 3)), rel=1e-9)
    chi = _rows(H.chisq_independence(spark, sf_dir))
    table = pd.crosstab(clean.employment_status, clean.risk_label).to_numpy(float)
    e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    assert chi["employment_status"]["statistic"] == pytest.approx(((table - e) ** 2 / e).sum(), rel=1e-9)
    pe = {(r.x, r.y): r for r in H.pearson_tests(spark, sf_dir).collect()}
    assert pe[("income", "loan_amount")]["r"] == pytest.approx(clean.income.corr(clean.loan_amount), rel=1e-9)


def test_regression_and_vif(spark, sf_dir, clean):
    ols = H.ols_tier_on_score(spark, sf_dir).first()
    slope, intercept = np.polyfit(clean.credit_score, clean.risk_score_numeric, 1)
    assert ols["slope"] == pytest.approx(slope, rel=1e-9) and ols["intercept"] == pytest.approx(intercept, rel=1e-9)
    ft = modeling.feature_table(spark, sf_dir).toPandas()[modeling.FEATURES].dropna().to_numpy(float)
    got = {r.feature: r.vif for r in H.vif_features(spark, sf_dir).collect()}
    for j, name in enumerate(modeling.FEATURES):
        others = np.column_stack([np.ones(len(ft)), np.delete(ft, j, axis=1)])
        beta = np.linalg.lstsq(others, ft[:, j], rcond=None)[0]
        res = ft[:, j] - others @ beta
        r2 = 1 - (res ** 2).sum() / ((ft[:, j] - ft[:, j].mean()) ** 2).sum()
        assert got[name] == pytest.approx(1 / (1 - r2), rel=1e-6)
