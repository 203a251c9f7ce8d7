"""Hypothesis tests over the clean table.

Each test is a distributed reduction to sufficient statistics (counts, sums,
co-moments, rank sums, contingency cells); only those few numbers reach the
driver, where the statistic and its p-value are finished. Ranks come from
``loanlens.operators.ranks`` (mid-ranks over distinct values, joined only to
already-aggregated value counts), so a value shared by a third of the rows
costs no more than any other.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions import exprs as X
from loanlens.functions.distributions import chi2_sf, f_sf, normal_ppf, normal_sf, t_two_sided
from loanlens.operators.quantiles import exact_quantiles, long_values
from loanlens.operators.ranks import value_ranks
from loanlens.operators.sampling import take_per_group
from loanlens.plans.common import clean_table
from loanlens.plans.profiling import RISK6

TIER = "risk_label"


# --------------------------------------------------------------- t and ANOVA

def pooled_t(df: DataFrame, col: str, by: str, a: str, b: str) -> dict:
    x = F.col(col).cast("double")
    r = df.agg(*[f(F.when(F.col(by) == g, x)).alias(f"{name}_{k}")
                 for k, g in (("a", a), ("b", b))
                 for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_samp))]).first()
    n1, n2 = r["n_a"], r["n_b"]
    dof = float(n1 + n2 - 2)
    t = None
    if n1 >= 1 and n2 >= 1 and dof > 0:
        sp2 = ((n1 - 1) * (r["v_a"] or 0.0) + (n2 - 1) * (r["v_b"] or 0.0)) / dof
        den = math.sqrt(sp2 * (1.0 / n1 + 1.0 / n2))
        diff = r["m_a"] - r["m_b"]
        t = diff / den if den > 0 else (math.copysign(math.inf, diff) if diff else None)
    return {"n_a": n1, "n_b": n2, "t": t, "dof": dof, "p": t_two_sided(t, dof) if t is not None else None}


def pooled_ttest_low_high(spark: SparkSession, base: str) -> DataFrame:
    """Pooled-variance two-sample t-test, Low against High, for score and income."""
    clean = clean_table(spark, base)
    rows = []
    for col in ("credit_score", "income"):
        r = pooled_t(clean, col, TIER, "Low", "High")
        rows.append((col, r["n_a"], r["n_b"], r["t"], r["dof"], r["p"]))
    return spark.createDataFrame(rows, "variable string, n_low bigint, n_high bigint, statistic double, "
                                       "dof double, p_value double")


def one_way_anova(df: DataFrame, col: str, by: str) -> dict:
    """F across the groups present: between-group over within-group mean squares."""
    g = (df.filter(F.col(col).isNotNull()).groupBy(by)
         .agg(F.count(col).alias("n"), F.avg(F.col(col).cast("double")).alias("m"),
              F.var_pop(F.col(col).cast("double")).alias("v")).collect())
    k = len(g)
    n = sum(r["n"] for r in g)
    if k < 2 or n - k <= 0:
        return {"F": None, "d1": max(k - 1, 0), "d2": n - k, "p": None}
    grand = sum(r["n"] * r["m"] for r in g) / n
    ssb = sum(r["n"] * (r["m"] - grand) ** 2 for r in g)
    ssw = sum(r["n"] * r["v"] for r in g)
    d1, d2 = k - 1, n - k
    f = (ssb / d1) / (ssw / d2) if ssw > 0 else (math.inf if ssb > 0 else None)
    return {"F": f, "d1": d1, "d2": d2, "p": f_sf(f, d1, d2) if f is not None else None}


def anova_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA of score and of income across the tiers."""
    clean = clean_table(spark, base)
    rows = []
    for col in ("credit_score", "income"):
        r = one_way_anova(clean, col, TIER)
        rows.append((col, r["F"], r["d1"], r["d2"], r["p"]))
    return spark.createDataFrame(rows, "variable string, statistic double, dof_between int, "
                                       "dof_within bigint, p_value double")


def levene(df: DataFrame, col: str, by: str) -> dict:
    """Median-centred Levene test: ANOVA of |x - group median|."""
    med = exact_quantiles(df, [col], [0.5], by=[by])
    rows = [(k[0], v[0.5]) for k, v in med.items() if v["n"] > 0]
    medians = df.sparkSession.createDataFrame(rows, T.StructType([
        T.StructField(by, df.schema[by].dataType), T.StructField("_med", T.DoubleType())]))
    z = df.join(F.broadcast(medians), by).withColumn("_z", F.abs(F.col(col) - F.col("_med")))
    return one_way_anova(z, "_z", by)


def levene_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Equal credit-score variance across tiers (median-centred Levene)."""
    r = levene(clean_table(spark, base), "credit_score", TIER)
    return spark.createDataFrame([(r["F"], r["d1"], r["d2"], r["p"])],
                                 "statistic double, dof_between int, dof_within bigint, p_value double")


# --------------------------------------------------------------- rank tests

def rank_sums(df: DataFrame, col: str, by: str) -> tuple[dict, int, float]:
    """Per group: rows and sum of mid-ranks of ``col`` over all rows; plus N and the tie term."""
    data = df.filter(F.col(col).isNotNull())
    ranks = value_ranks(data, col)
    counts = data.groupBy(by, F.col(col).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("c"))
    t = F.col("t").cast("double")
    # each value's tie term (t^3 - t), shared out over its groups by their counts
    sums = (counts.join(ranks, "value").groupBy(by)
            .agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.col("midrank")).alias("R"),
                 F.sum((F.pow(t, 3) - t) * F.col("c") / t).alias("ties")).collect())
    n = sum(int(r["n"]) for r in sums)
    ties = sum(float(r["ties"]) for r in sums)
    return {r[by]: (int(r["n"]), float(r["R"])) for r in sums}, n, ties


def mann_whitney(df: DataFrame, col: str, by: str, first: str, second: str, alternative: str) -> dict:
    """U of the first sample, normal approximation with tie and continuity corrections."""
    two = df.filter(F.col(by).isin(first, second))
    groups, n, ties = rank_sums(two, col, by)
    n1, r1 = groups.get(first, (0, 0.0))
    n2, _ = groups.get(second, (0, 0.0))
    u = r1 - n1 * (n1 + 1) / 2.0
    mu = n1 * n2 / 2.0
    var = n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1))) if n > 1 else 0.0
    p = None
    if var > 0:
        sigma = math.sqrt(var)
        if alternative == "two-sided":
            p = min(1.0, 2.0 * normal_sf((abs(u - mu) - 0.5) / sigma))
        elif alternative == "greater":
            p = normal_sf((u - mu - 0.5) / sigma)
        else:
            p = normal_sf((mu - u - 0.5) / sigma)
    return {"u": u, "p": p}


def mannwhitney_tests(spark: SparkSession, base: str) -> DataFrame:
    """Utilization Low vs High (two-sided) and debt-to-income High > Low (one-sided)."""
    clean = clean_table(spark, base)
    specs = [("credit_utilization", "Low", "High", "two-sided"),
             ("debt_to_income_ratio", "High", "Low", "greater")]
    rows = []
    for col, a, b, alt in specs:
        r = mann_whitney(clean, col, TIER, a, b, alt)
        rows.append((col, a, b, alt, r["u"], r["p"]))
    return spark.createDataFrame(rows, "variable string, first_sample string, second_sample string, "
                                       "alternative string, u double, p_value double")


def kruskal(df: DataFrame, col: str, by: str) -> dict:
    groups, n, ties = rank_sums(df, col, by)
    k = len(groups)
    if n < 2 or k < 2:
        return {"H": None, "dof": max(k - 1, 0), "p": None}
    h = 12.0 / (n * (n + 1.0)) * sum(r * r / c for c, r in groups.values()) - 3.0 * (n + 1.0)
    corr = 1.0 - ties / (float(n) ** 3 - n)
    h = h / corr if corr > 0 else None
    return {"H": h, "dof": k - 1, "p": chi2_sf(h, k - 1) if h is not None else None}


def kruskal_repayment(spark: SparkSession, base: str) -> DataFrame:
    """Kruskal-Wallis H of repayment history across tiers, tie-corrected."""
    r = kruskal(clean_table(spark, base), "repayment_history", TIER)
    return spark.createDataFrame([(r["H"], r["dof"], r["p"])], "statistic double, dof int, p_value double")


# --------------------------------------------------------------- correlation

def _pearson_from_moments(n, sx, sy, sxx, syy, sxy):
    vx, vy = sxx - sx * sx / n, syy - sy * sy / n
    if n < 2 or vx <= 0 or vy <= 0:
        return None
    return max(-1.0, min(1.0, (sxy - sx * sy / n) / math.sqrt(vx * vy)))


def _r_p(r, n):
    if r is None:
        return None
    if abs(r) >= 1.0:
        return 0.0
    t = r * math.sqrt((n - 2) / (1.0 - r * r))
    return t_two_sided(t, n - 2)


def pearson(df: DataFrame, x: str, y: str) -> dict:
    data = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = data.agg(F.count(F.lit(1)).alias("n"),
                 F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r")).first()
    rv = None if r["r"] is None else max(-1.0, min(1.0, r["r"]))
    return {"n": r["n"], "r": rv, "p": _r_p(rv, r["n"])}


def pearson_tests(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r with a two-sided t-test: score vs utilization, income vs loan."""
    clean = clean_table(spark, base)
    rows = []
    for x, y in (("credit_score", "credit_utilization"), ("income", "loan_amount")):
        r = pearson(clean, x, y)
        rows.append((x, y, r["n"], r["r"], r["p"]))
    return spark.createDataFrame(rows, "x string, y string, n bigint, r double, p_value double")


def spearman(df: DataFrame, x: str, y: str) -> dict:
    """Pearson correlation of mid-ranks, from distinct (x, y) pairs and their counts."""
    data = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = data.groupBy(F.col(x).cast("double").alias("vx"), F.col(y).cast("double").alias("vy")).agg(
        F.count(F.lit(1)).alias("c"))
    rx = value_ranks(data, x).select(F.col("value").alias("vx"), F.col("midrank").alias("rx"))
    ry = value_ranks(data, y).select(F.col("value").alias("vy"), F.col("midrank").alias("ry"))
    j = pairs.join(rx, "vx").join(ry, "vy")
    n = data.count()
    centre = (n + 1) / 2.0          # mean of the mid-ranks; centring keeps the sums well-conditioned
    dx, dy, c = F.col("rx") - centre, F.col("ry") - centre, F.col("c")
    m = j.agg(F.sum(c * dx * dx).alias("sxx"), F.sum(c * dy * dy).alias("syy"),
              F.sum(c * dx * dy).alias("sxy")).first()
    rho = None
    if n >= 2 and m["sxx"] and m["syy"] and m["sxx"] > 0 and m["syy"] > 0:
        rho = max(-1.0, min(1.0, m["sxy"] / math.sqrt(m["sxx"] * m["syy"])))
    return {"n": n, "rho": rho, "p": _r_p(rho, n)}


def spearman_tests(spark: SparkSession, base: str) -> DataFrame:
    """Spearman rho with significance: DTI vs tier code, repayment vs defaults."""
    clean = clean_table(spark, base)
    rows = []
    for x, y in (("debt_to_income_ratio", "risk_score_numeric"), ("repayment_history", "num_defaults")):
        r = spearman(clean, x, y)
        rows.append((x, y, r["n"], r["rho"], r["p"]))
    return spark.createDataFrame(rows, "x string, y string, n bigint, rho double, p_value double")


# --------------------------------------------------------------- contingency

def chi_square(df: DataFrame, row: str, col: str) -> dict:
    """Independence test over the row and column values present (empty cells count)."""
    cells = df.groupBy(F.col(row).alias("r"), F.col(col).alias("c")).agg(F.count(F.lit(1)).alias("o")).collect()
    rows = sorted({x["r"] for x in cells}, key=str)
    cols = sorted({x["c"] for x in cells}, key=str)
    obs = {(x["r"], x["c"]): x["o"] for x in cells}
    rt = {r: sum(obs.get((r, c), 0) for c in cols) for r in rows}
    ct = {c: sum(obs.get((r, c), 0) for r in rows) for c in cols}
    n = sum(rt.values())
    dof = (len(rows) - 1) * (len(cols) - 1)
    stat = 0.0
    for r in rows:
        for c in cols:
            e = rt[r] * ct[c] / n
            d = abs(obs.get((r, c), 0) - e)
            if dof == 1:
                d -= min(0.5, d)
            stat += d * d / e
    return {"stat": stat, "dof": dof, "p": chi2_sf(stat, dof) if dof > 0 else None}


def chisq_independence(spark: SparkSession, base: str) -> DataFrame:
    """Status vs tier and any-default vs tier."""
    clean = clean_table(spark, base).withColumn("has_default", X.has_default())
    rows = []
    for row in ("employment_status", "has_default"):
        r = chi_square(clean, row, TIER)
        rows.append((row, r["stat"], r["dof"], r["p"]))
    return spark.createDataFrame(rows, "row_variable string, statistic double, dof int, p_value double")


# --------------------------------------------------------------- regression

def ols_tier_on_score(spark: SparkSession, base: str) -> DataFrame:
    """Tier code on credit score with an intercept: line, R-squared and F test."""
    clean = clean_table(spark, base)
    r = clean.agg(F.regr_count("risk_score_numeric", "credit_score").alias("n"),
                  F.regr_intercept("risk_score_numeric", "credit_score").alias("a"),
                  F.regr_slope("risk_score_numeric", "credit_score").alias("b"),
                  F.regr_r2("risk_score_numeric", "credit_score").alias("r2")).first()
    n, r2 = r["n"], r["r2"]
    f = None if r2 is None or n < 3 else (math.inf if r2 >= 1 else r2 / (1 - r2) * (n - 2))
    p = f_sf(f, 1, n - 2) if f is not None else None
    return spark.createDataFrame([(r["a"], r["b"], r2, f, 1, n - 2, p)],
                                 "intercept double, slope double, r_squared double, f_statistic double, "
                                 "dof_model int, dof_resid bigint, p_value double")


def cross_moments(df: DataFrame, cols) -> tuple[int, np.ndarray, np.ndarray]:
    """n, means and the centred cross-product matrix of ``cols`` over complete rows, one pass."""
    data = df.filter(F.lit(True) if not cols else
                     F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(a, b).alias(f"c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    r = data.agg(*aggs).first()
    k = len(cols)
    n = r["n"]
    means = np.array([r[f"m{i}"] or 0.0 for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = (r[f"c{i}_{j}"] or 0.0) * n
    return n, means, cov


def vif(df: DataFrame, cols) -> list[tuple[str, float | None]]:
    """1 / (1 - R^2_j), each column regressed on the others; None where they determine it or it is constant."""
    _, _, cp = cross_moments(df, cols)
    sd = np.sqrt(np.diag(cp))
    scale = np.where(sd > 0, sd, 1.0)
    corr = cp / np.outer(scale, scale)
    out = []
    for j, c in enumerate(cols):
        others = [i for i in range(len(cols)) if i != j and sd[i] > 0]
        r2 = float(corr[j, others] @ np.linalg.pinv(corr[np.ix_(others, others)], 1e-12, hermitian=True) @ corr[others, j])
        out.append((c, None if sd[j] == 0 or r2 >= 1 - 1e-10 else 1 / (1 - r2)))
    return out


def vif_features(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation of each model feature; collinear above ten."""
    from loanlens.plans.modeling import FEATURES, feature_table

    rows = [(c, v, v is not None and v > 10) for c, v in vif(feature_table(spark, base), FEATURES)]
    return spark.createDataFrame(rows, "feature string, vif double, collinear boolean")


def ols_fit(df: DataFrame, y: str, xs) -> dict:
    """Least squares with an intercept from one pass of cross-products."""
    cols = [y, *xs]
    n, means, cp = cross_moments(df, cols)
    k = len(xs)
    sxx, sxy, syy = cp[1:, 1:], cp[1:, 0], cp[0, 0]
    # The pseudo-inverse shares a coefficient among columns that determine each other, and gives constant ones 0.
    scale = np.sqrt(np.diag(sxx))
    scale = np.where(scale > 0, scale, 1.0)
    scaled = sxx / np.outer(scale, scale)
    inv = np.linalg.pinv(scaled, 1e-13, hermitian=True) / np.outer(scale, scale)
    beta = inv @ sxy
    intercept = means[0] - means[1:] @ beta
    sse = float(syy - beta @ sxy)
    dof = n - (np.linalg.matrix_rank(scaled, 1e-13, hermitian=True) if k else 0) - 1
    s2 = sse / dof
    se_b = np.sqrt(np.diag(inv) * s2)
    se_a = math.sqrt(s2 * (1.0 / n + means[1:] @ inv @ means[1:]))
    return {"n": n, "k": k, "beta": beta, "intercept": float(intercept), "se_b": se_b, "se_a": se_a,
            "sse": sse, "sst": float(syy), "dof": dof, "means": means, "cp": cp}


def _residual_moments(df: DataFrame, y: str, xs, fit: dict) -> dict:
    """Skewness, kurtosis and the Durbin-Watson statistic of the residuals in
    row_id order, without ordering the whole table in one task: residual
    differences are taken within row_id range buckets and the bucket edges are
    stitched together from a small per-bucket table."""
    resid = F.col(y) - F.lit(fit["intercept"])
    for b, x in zip(fit["beta"], xs):
        resid = resid - F.lit(float(b)) * F.col(x)
    data = df.select("row_id", resid.alias("e")).filter(F.col("e").isNotNull())
    mom = data.agg(F.count(F.lit(1)).alias("n"), F.avg("e").alias("m"),
                   F.avg(F.pow("e", 2)).alias("m2"), F.avg(F.pow("e", 3)).alias("m3"),
                   F.avg(F.pow("e", 4)).alias("m4")).first()
    n, m = mom["n"], mom["m"]
    c2 = mom["m2"] - m * m
    c3 = mom["m3"] - 3 * m * mom["m2"] + 2 * m ** 3
    c4 = mom["m4"] - 4 * m * mom["m3"] + 6 * m * m * mom["m2"] - 3 * m ** 4
    skew = c3 / c2 ** 1.5 if c2 > 0 else None
    kurt = c4 / c2 ** 2 if c2 > 0 else None
    # row_id range buckets of about a million rows each; differences inside a
    # bucket come from a window, those across bucket edges from a small table
    from pyspark.ml.feature import Bucketizer
    nb = int(min(100_000, max(64, -(-n // 1_000_000))))
    cuts = data.agg(F.percentile_approx("row_id", [i / nb for i in range(1, nb)], max(1000, 10 * nb))
                    .alias("q")).first()["q"] or []
    splits = [-math.inf] + sorted({float(c) for c in cuts}) + [math.inf]
    rid = data.withColumn("rid", F.col("row_id").cast("double"))
    bucketed = (Bucketizer(splits=splits, inputCol="rid", outputCol="bk").transform(rid) if len(splits) > 2
                else rid.withColumn("bk", F.lit(0.0)))
    w = Window.partitionBy("bk").orderBy("row_id")
    inner = bucketed.withColumn("d", F.col("e") - F.lag("e").over(w)).agg(F.sum(F.pow("d", 2))).first()[0] or 0.0
    edges = (bucketed.groupBy("bk").agg(F.min_by("e", "row_id").alias("first"), F.max_by("e", "row_id").alias("last"))
             .orderBy("bk").collect())
    between = sum((b["first"] - a["last"]) ** 2 for a, b in zip(edges, edges[1:]))
    dw = (inner + between) / (c2 * n) if c2 > 0 else None
    return {"skew": skew, "kurtosis": kurt, "dw": dw, "n": n}


def _normality_tests(skew, kurt, n):
    """Omnibus (D'Agostino-Pearson K^2) and Jarque-Bera on residual moments."""
    jb = n / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0)
    jb_p = math.exp(-jb / 2.0)
    # D'Agostino skewness test
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.asinh(y / alpha)
    # Anscombe-Glynn kurtosis test
    e = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurt - e) / math.sqrt(var_b2)
    sqrt_beta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(
        6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1 + 4.0 / sqrt_beta1 ** 2))
    t1 = 1 - 2 / (9.0 * a)
    den = 1 + x * math.sqrt(2 / (a - 4.0))
    t2 = math.copysign(abs((1 - 2.0 / a) / den) ** (1 / 3.0), (1 - 2.0 / a) / den) if den != 0 else 0.0
    z2 = (t1 - t2) / math.sqrt(2 / (9.0 * a))
    k2 = z1 * z1 + z2 * z2
    return {"omnibus": k2, "omnibus_p": chi2_sf(k2, 2), "jarque_bera": jb, "jarque_bera_p": jb_p}


def ols_summary_of(df: DataFrame, y: str, xs, alpha: float = 0.05) -> list[tuple[str, str, float | None]]:
    """Regression summary as (section, name, value) rows: coefficients with
    standard errors, t, p and confidence bounds; fit criteria; residual
    diagnostics; and the condition number of the design."""
    xs = list(xs)
    fit = ols_fit(df, y, xs)
    n, k, dof = fit["n"], fit["k"], fit["dof"]
    tcrit = _t_quantile(1 - alpha / 2, dof)
    rows = []
    terms = [("const", fit["intercept"], fit["se_a"])] + [
        (x, float(b), float(se)) for x, b, se in zip(xs, fit["beta"], fit["se_b"])]
    for name, coef, se in terms:
        t = coef / se if se > 0 else None
        rows += [("coef", name, coef), ("std_err", name, se), ("t", name, t),
                 ("p_value", name, t_two_sided(t, dof) if t is not None else None),
                 ("ci_lower", name, coef - tcrit * se), ("ci_upper", name, coef + tcrit * se)]
    r2 = 1 - fit["sse"] / fit["sst"] if fit["sst"] > 0 else None
    adj = 1 - (1 - r2) * (n - 1) / dof if r2 is not None else None
    fstat = (r2 / k) / ((1 - r2) / dof) if r2 is not None and r2 < 1 else None
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit["sse"] / n) + 1)
    rows += [("fit", "n", float(n)), ("fit", "r_squared", r2), ("fit", "adj_r_squared", adj),
             ("fit", "f_statistic", fstat), ("fit", "f_p_value", f_sf(fstat, k, dof) if fstat else None),
             ("fit", "log_likelihood", llf), ("fit", "aic", -2 * llf + 2 * (k + 1)),
             ("fit", "bic", -2 * llf + math.log(n) * (k + 1))]
    res = _residual_moments(df, y, xs, fit)
    norm = _normality_tests(res["skew"], res["kurtosis"], n) if res["skew"] is not None and n > 8 else {}
    rows += [("residuals", "skew", res["skew"]), ("residuals", "kurtosis", res["kurtosis"]),
             ("residuals", "durbin_watson", res["dw"])] + [("residuals", k_, v) for k_, v in norm.items()]
    # condition number of the design with an intercept column (raw cross-products)
    means, cp = fit["means"][1:], fit["cp"][1:, 1:]
    xtx = np.zeros((k + 1, k + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * means
    xtx[1:, 1:] = cp + n * np.outer(means, means)
    eig = np.linalg.eigvalsh(xtx)
    rows.append(("design", "condition_number", float(math.sqrt(eig.max() / eig.min())) if eig.min() > 0 else None))
    return rows


def _t_quantile(p: float, dof: float) -> float:
    """Student t quantile by bisection on the two-sided tail."""
    target = 2 * (1 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, dof) > target:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_two_sided(mid, dof) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def ols_summary(spark: SparkSession, base: str, y: str = "risk_score_numeric",
                xs=("credit_score", "credit_utilization", "num_defaults", "repayment_history",
                    "debt_to_income_ratio")) -> DataFrame:
    """Full regression summary for a response and regressors of the clean table."""
    rows = ols_summary_of(clean_table(spark, base), y, xs)
    return spark.createDataFrame([(a, b, None if v is None else float(v)) for a, b, v in rows],
                                 "section string, name string, value double")


# --------------------------------------------------------------- normality

def ship_by_value() -> None:
    """Send this package's code to Python workers inside the task, so grouped
    pandas steps work even where the package is not installed on executors."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules["loanlens"])


def _royston_coefficients(n: int) -> np.ndarray:
    """Shapiro-Wilk weights by Royston's (1995) approximation."""
    m = np.array([normal_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(m @ m)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
        return a
    u = 1.0 / math.sqrt(n)
    c = m / math.sqrt(mm)
    an = c[-1] + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
    a = np.empty(n)
    if n > 5:
        an1 = (c[-2] + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4
               - 3.582633 * u ** 5)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    return a


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """W and its p-value (Royston 1995) for 3 or more values; None for a constant sample."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3:
        return None, None
    ss = float(((x - x.mean()) ** 2).sum())
    if ss <= 0:
        return None, None
    a = _royston_coefficients(n)
    w = min(1.0, float(a @ x) ** 2 / ss)
    if n == 3:
        p = max(0.0, min(1.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))))
        return w, p
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        mu = 0.544 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        inner = gamma - math.log(1 - w)
        if inner <= 0:
            return w, 0.0
        z = (-math.log(inner) - mu) / sigma
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        sigma = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
        z = (math.log(1 - w) - mu) / sigma
    return w, max(0.0, min(1.0, normal_sf(z)))


def shapiro_wilk_screen(spark: SparkSession, base: str, sample: int = 200, seed: int = 42,
                        columns=None, segments=None) -> DataFrame:
    """Shapiro-Wilk W and p per risk column, overall and per tier, on repeatable
    200-row samples (smallest key hashes). Each sample is bounded, so W is
    finished per group in pandas."""
    clean = clean_table(spark, base)
    cols = list(columns or RISK6)
    seg = F.explode(F.array(F.lit("all"), F.col(TIER))).alias("segment")
    long = (long_values(clean.select("row_id", TIER, *cols), cols, ["row_id", TIER])
            .select("row_id", seg, "column_name", "x"))
    if segments is not None:
        long = long.filter(F.col("segment").isin(*segments))
    groups = [(r["segment"], r["column_name"]) for r in long.select("segment", "column_name").distinct().collect()]
    picked = take_per_group(long, ["segment", "column_name"], {g: sample for g in groups}, seed=seed)

    ship_by_value()

    def finish(pdf):
        import pandas as pd
        w, p = shapiro_wilk(pdf["x"].to_numpy())
        return pd.DataFrame({"column_name": [pdf["column_name"].iloc[0]], "segment": [pdf["segment"].iloc[0]],
                             "n": [len(pdf)], "w": [w], "p_value": [p]})

    return (picked.select("segment", "column_name", "x").groupBy("segment", "column_name")
            .applyInPandas(finish, "column_name string, segment string, n int, w double, p_value double"))


# --------------------------------------------------------------- battery

def hypothesis_battery(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """The sixteen standard tests as one table with significance and a
    conclusion that follows the p-value."""
    clean = clean_table(spark, base)
    results = []
    for col in ("credit_score", "income"):
        r = pooled_t(clean, col, TIER, "Low", "High")
        results.append(("pooled_ttest_low_high", col, r["t"], r["p"], f"mean {col} of Low and High tiers"))
    for col, a, b, alt in (("credit_utilization", "Low", "High", "two-sided"),
                           ("debt_to_income_ratio", "High", "Low", "greater")):
        r = mann_whitney(clean, col, TIER, a, b, alt)
        results.append(("mannwhitney_tests", col, r["u"], r["p"], f"{col} distribution of {a} vs {b}"))
    for col in ("credit_score", "income"):
        r = one_way_anova(clean, col, TIER)
        results.append(("anova_by_tier", col, r["F"], r["p"], f"mean {col} across tiers"))
    with_default = clean.withColumn("has_default", X.has_default())
    for row in ("employment_status", "has_default"):
        r = chi_square(with_default, row, TIER)
        results.append(("chisq_independence", row, r["stat"], r["p"], f"{row} and risk tier association"))
    for x, y in (("credit_score", "credit_utilization"), ("income", "loan_amount")):
        r = pearson(clean, x, y)
        results.append(("pearson_tests", x, r["r"], r["p"], f"linear correlation of {x} and {y}"))
    for x, y in (("debt_to_income_ratio", "risk_score_numeric"), ("repayment_history", "num_defaults")):
        r = spearman(clean, x, y)
        results.append(("spearman_tests", x, r["rho"], r["p"], f"rank correlation of {x} and {y}"))
    sw = shapiro_wilk_screen(spark, base, columns=["credit_score"], segments=["all"]).first()
    results.append(("shapiro_wilk_screen", "credit_score", sw["w"] if sw else None, sw["p_value"] if sw else None,
                    "normality of credit_score"))
    r = levene(clean, "credit_score", TIER)
    results.append(("levene_by_tier", "credit_score", r["F"], r["p"], "equal credit_score variance across tiers"))
    r = kruskal(clean, "repayment_history", TIER)
    results.append(("kruskal_repayment", "repayment_history", r["H"], r["p"],
                    "repayment_history distribution across tiers"))
    ols = ols_tier_on_score(spark, base).first()
    results.append(("ols_tier_on_score", "credit_score", ols["f_statistic"], ols["p_value"],
                    "credit_score explaining the tier code"))
    rows = []
    for test, var, stat, p, subject in results:
        sig = p is not None and p < alpha
        conclusion = (f"Significant at {alpha}: evidence of a difference in {subject}" if sig else
                      f"Not significant at {alpha}: no evidence of a difference in {subject}")
        rows.append((test, var, None if stat is None else float(np.round(stat, 4)),
                     None if p is None else float(np.round(p, 4)), "Yes" if sig else "No", conclusion))
    return spark.createDataFrame(rows, "test string, variable string, statistic double, p_value double, "
                                       "significant string, conclusion string")

