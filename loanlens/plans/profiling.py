"""Profiles of the clean table: column summaries, value counts, histograms,
box-plot statistics, correlations, crosstabs, scatter samples, the bandings
of each applicant, the latent risk score and z-scores.

Wide summaries are single aggregations over all columns at once; quantiles
come from the exact order-statistics helper; histograms and box statistics
join the values with a handful of per-column bounds (a proven-small
broadcast) and aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import bands as B
from loanlens.functions import exprs as X
from loanlens.operators.quantiles import approx_quantile_scalars, exact_quantiles, long_values
from loanlens.operators.sampling import take_per_group
from loanlens.plans.common import clean_table, with_clean

NUMERIC = ["age", "income", "loan_amount", "loan_tenure", "credit_score", "credit_utilization",
           "repayment_history", "num_defaults", "debt_to_income_ratio", "monthly_emi",
           "emi_to_income_ratio", "risk_score_numeric"]
# The six risk columns used by box plots, clustering and normality screens.
RISK6 = ["credit_score", "income", "credit_utilization", "repayment_history", "num_defaults",
         "debt_to_income_ratio"]
# The eight main numeric columns: the six risk columns plus age and loan amount.
MAIN8 = RISK6 + ["age", "loan_amount"]

DESCRIBE_SCHEMA = ("column_name string, count bigint, mean double, stddev double, min double, "
                   "p25 double, p50 double, p75 double, max double")


def _moments(df: DataFrame, cols) -> dict:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    return df.agg(*aggs).first().asDict()


def _describe(spark, df, quantiles) -> DataFrame:
    m = _moments(df, NUMERIC)
    rows = []
    for c in NUMERIC:
        q = quantiles.get(c, {})
        n = m[f"{c}__n"]
        rows.append((c, n, m[f"{c}__mean"], m[f"{c}__sd"] if n >= 2 else None, m[f"{c}__min"],
                     q.get(0.25), q.get(0.5), q.get(0.75), m[f"{c}__max"]))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample sd, min, exact interpolated quartiles and max per numeric column."""
    clean = clean_table(spark, base)
    res = exact_quantiles(clean, NUMERIC, [0.25, 0.5, 0.75])
    return _describe(spark, clean, {k[0]: v for k, v in res.items()})


DESCRIBE_NUMERIC_SQL = with_clean("\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS p25, "
    f"quantile_cont({c}, 0.5)::DOUBLE AS p50, quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max "
    f"FROM clean" for c in NUMERIC))


def approx_describe_numeric(spark: SparkSession, base: str, rank_error: float = 0.01) -> DataFrame:
    """As describe_numeric, with sketch quartiles (rank error at most ``rank_error * n``)."""
    clean = clean_table(spark, base)
    accuracy = int(math.ceil(2.0 / rank_error))
    q = approx_quantile_scalars(clean, NUMERIC, [0.25, 0.5, 0.75], accuracy)
    return _describe(spark, clean, q)


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share per value of employment status and of risk tier."""
    clean = clean_table(spark, base)
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                             for c in ("employment_status", "risk_label")]))
    counts = (clean.select(kv.alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_n"))
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "count", (F.col("count") / F.col("_n")).alias("share")))


CATEGORY_COUNTS_SQL = with_clean("""
, kv AS (SELECT 'employment_status' AS column_name, employment_status AS value FROM clean
         UNION ALL SELECT 'risk_label', risk_label FROM clean)
SELECT column_name, value, count(*)::BIGINT AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM kv WHERE value IS NOT NULL GROUP BY column_name, value""")


def equal_width_histogram(long: DataFrame, keys, bins: int, with_mean: bool) -> DataFrame:
    """(keys, bin, lower, upper, count[, column_mean]) over ``x``; empty bins included.

    w = (max - min) / bins; bin = min(bins - 1, floor((x - min) / w)), or 0 when
    max = min. The per-key bounds are one row per key.
    """
    keys = list(keys)
    stats = long.groupBy(*keys).agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"),
                                    F.avg("x").alias("column_mean"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = long.join(F.broadcast(stats), keys).select(
        *keys, F.when(F.col("_w") > 0, F.least(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")),
                                               F.lit(bins - 1))).otherwise(F.lit(0)).cast("int").alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"), "column_mean")
    return out if with_mean else out.drop("column_mean")


def histograms(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """30-bin equal-width histograms with the mean, for the eight main columns."""
    long = long_values(clean_table(spark, base), MAIN8)
    return equal_width_histogram(long, ["column_name"], bins, True)


def _hist_sql(source: str, keys: str, bins: int, with_mean: bool) -> str:
    mean = ", s.m AS column_mean" if with_mean else ""
    return f"""
, src AS ({source}),
s AS (SELECT {keys}, min(x) AS lo, max(x) AS hi, avg(x) AS m, (max(x) - min(x)) / {float(bins)} AS w
      FROM src GROUP BY {keys}),
b AS (SELECT {', '.join('src.' + k.strip() for k in keys.split(','))},
             CASE WHEN s.w > 0 THEN least(floor((x - s.lo) / s.w), {bins - 1}) ELSE 0 END::INTEGER AS bin
      FROM src JOIN s USING ({keys})),
c AS (SELECT {keys}, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT s.*, unnest(range(0, {bins}))::INTEGER AS bin FROM s)
SELECT {', '.join('g.' + k.strip() for k in keys.split(','))}, g.bin, g.lo + g.bin * g.w AS lower,
       g.lo + (g.bin + 1) * g.w AS upper, coalesce(c.n, 0)::BIGINT AS count{mean.replace('s.m', 'g.m')}
FROM g LEFT JOIN c USING ({keys}, bin)"""


HISTOGRAMS_SQL = with_clean(_hist_sql(
    " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM clean WHERE {c} IS NOT NULL"
                       for c in MAIN8), "column_name", 30, True))


def score_histogram_by_tier(spark: SparkSession, base: str, bins: int = 28) -> DataFrame:
    """28-bin credit-score histogram per tier over that tier's own range."""
    long = (clean_table(spark, base).filter(F.col("credit_score").isNotNull())
            .select("risk_label", F.col("credit_score").cast("double").alias("x")))
    return equal_width_histogram(long, ["risk_label"], bins, False)


SCORE_HISTOGRAM_BY_TIER_SQL = with_clean(_hist_sql(
    "SELECT risk_label, credit_score::DOUBLE AS x FROM clean WHERE credit_score IS NOT NULL",
    "risk_label", 28, False))


def box_stats_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per tier and column."""
    clean = clean_table(spark, base)
    q = exact_quantiles(clean, RISK6, [0.25, 0.5, 0.75], by=["risk_label"])
    rows = []
    for (tier, col), v in q.items():
        if v["n"] == 0:
            continue
        q1, med, q3 = v[0.25], v[0.5], v[0.75]
        iqr = q3 - q1
        rows.append((tier, col, q1, med, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    fences = spark.createDataFrame(rows, "risk_label string, column_name string, q1 double, median double, "
                                         "q3 double, _lo double, _hi double")
    long = long_values(clean, RISK6, ["risk_label"])
    inside = F.col("x").between(F.col("_lo"), F.col("_hi"))
    agg = (long.join(F.broadcast(fences), ["risk_label", "column_name"])
           .groupBy("risk_label", "column_name", "q1", "median", "q3")
           .agg(F.min(F.when(inside, F.col("x"))).alias("lower_whisker"),
                F.max(F.when(inside, F.col("x"))).alias("upper_whisker"),
                X.count_if(~inside).alias("outliers")))
    return agg


BOX_STATS_BY_TIER_SQL = with_clean("""
, src AS (""" + " UNION ALL ".join(
    f"SELECT risk_label, '{c}' AS column_name, {c}::DOUBLE AS x FROM clean" for c in RISK6) + """),
q AS (SELECT risk_label, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM src GROUP BY ALL)
SELECT q.risk_label, q.column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM src JOIN q USING (risk_label, column_name) GROUP BY q.risk_label, q.column_name, q1, median, q3""")


def correlation_pairs(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every pair (in column order) from one pass of co-moments;
    null when a column is constant."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = [F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(f"{a}__{b}")
            for a, b in pairs]
    row = df.agg(*aggs)

    def clamp(c):
        return F.when(c.isNull(), c).otherwise(F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))

    return row.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"), clamp(F.col(f"{a}__{b}")).alias("r"))
        for a, b in pairs])))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise Pearson correlations among the eight main columns (28 pairs)."""
    return correlation_pairs(clean_table(spark, base), MAIN8)


CORRELATION_MATRIX_SQL = with_clean("\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS column_x, '{b}' AS column_y, corr({a}, {b}) AS r FROM clean"
    for i, a in enumerate(MAIN8) for b in MAIN8[i + 1:]))


def _mix(df: DataFrame, row_col: str, tiers: list[str]) -> DataFrame:
    wide = df.groupBy(row_col).pivot("risk_label", tiers).count().fillna(0, subset=tiers)
    total = sum(F.col(t) for t in tiers)
    return wide.select(row_col, F.inline(F.array(*[
        F.struct(F.lit(t).alias("risk_label"), F.col(t).cast("long").alias("count"),
                 (F.col(t) * 100.0 / total).alias("row_pct")) for t in tiers])))


def _present_tiers(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select("risk_label").distinct().collect() if r[0] is not None)


def employment_tier_mix(spark: SparkSession, base: str) -> DataFrame:
    """Status by tier: counts and each status's percentage split over tiers, zero cells included."""
    clean = clean_table(spark, base)
    return _mix(clean, "employment_status", _present_tiers(clean))


EMPLOYMENT_TIER_MIX_SQL = with_clean("""
, s AS (SELECT DISTINCT employment_status FROM clean), t AS (SELECT DISTINCT risk_label FROM clean),
c AS (SELECT employment_status, risk_label, count(*) AS n FROM clean GROUP BY ALL),
tot AS (SELECT employment_status, count(*) AS n FROM clean GROUP BY ALL)
SELECT s.employment_status, t.risk_label, coalesce(c.n, 0)::BIGINT AS count,
       coalesce(c.n, 0) * 100.0 / tot.n AS row_pct
FROM s CROSS JOIN t LEFT JOIN c USING (employment_status, risk_label) JOIN tot USING (employment_status)""")


def age_tier_mix(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard age bin by tier as row percentages; ages outside the bins are left out."""
    kept = clean_table(spark, base).withColumn("age_bin", B.age_group_cut()).filter(F.col("age_bin").isNotNull())
    return _mix(kept, "age_bin", _present_tiers(kept))


AGE_TIER_MIX_SQL = with_clean("""
, k AS (SELECT *, CASE WHEN age > 20 AND age <= 30 THEN '21-30' WHEN age > 30 AND age <= 40 THEN '31-40'
                       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 65 THEN '51+' END AS age_bin
        FROM clean),
kk AS (SELECT * FROM k WHERE age_bin IS NOT NULL),
s AS (SELECT DISTINCT age_bin FROM kk), t AS (SELECT DISTINCT risk_label FROM kk),
c AS (SELECT age_bin, risk_label, count(*) AS n FROM kk GROUP BY ALL),
tot AS (SELECT age_bin, count(*) AS n FROM kk GROUP BY ALL)
SELECT s.age_bin, t.risk_label, coalesce(c.n, 0)::BIGINT AS count, coalesce(c.n, 0) * 100.0 / tot.n AS row_pct
FROM s CROSS JOIN t LEFT JOIN c USING (age_bin, risk_label) JOIN tot USING (age_bin)""")


def segment_points(spark: SparkSession, base: str, k: int = 500, seed: int = 42) -> DataFrame:
    """Up to k repeatable points per tier for the scatter views."""
    clean = clean_table(spark, base)
    tiers = _present_tiers(clean)
    picked = take_per_group(clean, ["risk_label"], {(t,): k for t in tiers}, seed=seed)
    return picked.select("row_id", "risk_label", "credit_score", "credit_utilization", "income", "loan_amount")


def preview_rows(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first n clean rows in file order (a top-n, not a full sort)."""
    return clean_table(spark, base).orderBy("row_id").limit(n)


PREVIEW_ROWS_SQL = with_clean("\nSELECT * FROM clean ORDER BY row_id LIMIT 100")


def applicant_bands(spark: SparkSession, base: str) -> DataFrame:
    """Every banding the reports use, per clean applicant."""
    return clean_table(spark, base).select(
        "row_id", B.utilization_bucket().alias("utilization_bucket"), B.age_group_case().alias("age_group"),
        B.age_group_cut().alias("age_bin"), B.score_band_case().alias("credit_band"),
        B.score_band_cut().alias("score_band"), B.score_label().alias("score_label"),
        B.letter_grade().alias("letter_grade"), B.repayment_band().alias("repayment_band"))


APPLICANT_BANDS_SQL = with_clean("""
SELECT row_id,
  CASE WHEN credit_utilization < 0.30 THEN 'Low (<30%)' WHEN credit_utilization < 0.60 THEN 'Medium (30-60%)'
       ELSE 'High (>60%)' END AS utilization_bucket,
  CASE WHEN age BETWEEN 21 AND 30 THEN '21-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
       WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END AS age_group,
  CASE WHEN age > 20 AND age <= 30 THEN '21-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 65 THEN '51+' END AS age_bin,
  CASE WHEN credit_score < 500 THEN 'Very Poor (<500)' WHEN credit_score < 600 THEN 'Poor (500-599)'
       WHEN credit_score < 670 THEN 'Fair (600-669)' WHEN credit_score < 740 THEN 'Good (670-739)'
       WHEN credit_score < 800 THEN 'Very Good (740-799)' ELSE 'Exceptional (800+)' END AS credit_band,
  CASE WHEN credit_score > 299 AND credit_score <= 499 THEN 'Very Poor (<500)'
       WHEN credit_score > 499 AND credit_score <= 579 THEN 'Poor (500-579)'
       WHEN credit_score > 579 AND credit_score <= 669 THEN 'Fair (580-669)'
       WHEN credit_score > 669 AND credit_score <= 739 THEN 'Good (670-739)'
       WHEN credit_score > 739 AND credit_score <= 799 THEN 'Very Good (740-799)'
       WHEN credit_score > 799 AND credit_score <= 851 THEN 'Exceptional (800+)' END AS score_band,
  CASE WHEN credit_score BETWEEN 300 AND 499 THEN 'Very Poor' WHEN credit_score BETWEEN 499 AND 579 THEN 'Poor'
       WHEN credit_score BETWEEN 579 AND 669 THEN 'Fair' WHEN credit_score BETWEEN 669 AND 739 THEN 'Good'
       WHEN credit_score BETWEEN 739 AND 799 THEN 'Very Good' WHEN credit_score BETWEEN 799 AND 850 THEN 'Exceptional'
       ELSE 'Unknown' END AS score_label,
  CASE WHEN credit_score >= 800 THEN 'A+' WHEN credit_score >= 740 THEN 'A' WHEN credit_score >= 670 THEN 'B'
       WHEN credit_score >= 580 THEN 'C' WHEN credit_score >= 500 THEN 'D' ELSE 'F' END AS letter_grade,
  CASE WHEN repayment_history >= 0 AND repayment_history <= 8 THEN 'Poor (0-8)'
       WHEN repayment_history > 8 AND repayment_history <= 16 THEN 'Fair (9-16)'
       WHEN repayment_history > 16 AND repayment_history <= 20 THEN 'Good (17-20)'
       WHEN repayment_history > 20 AND repayment_history <= 24 THEN 'Excellent (21-24)' END AS repayment_band
FROM clean""")


# Status terms of the latent risk score, by tidy status; others get the default.
STATUS_TERMS = {"Unemployed": 1.4, "Retired": 1.1, "Self-Employed": 1.0}
STATUS_TERM_DEFAULT = 0.85


def latent_score(df: DataFrame) -> DataFrame:
    """The noise-free latent risk score of an applicant row."""
    status = F.col("employment_status")
    term = F.lit(STATUS_TERM_DEFAULT)
    for s, v in reversed(list(STATUS_TERMS.items())):
        term = F.when(status == s, F.lit(v)).otherwise(term)
    score = (F.lit(5.0) * (F.lit(1.0) - (F.col("credit_score") - 300) / 550.0)
             + F.lit(3.0) * F.col("credit_utilization") + F.lit(1.8) * F.col("num_defaults")
             - F.lit(0.1) * F.col("repayment_history") + F.lit(2.5) * F.col("debt_to_income_ratio") + term)
    return df.withColumn("latent_score", score)


def latent_risk_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Latent score per clean row and tiers at its 55th and 85th percentiles."""
    scored = latent_score(clean_table(spark, base))
    q = exact_quantiles(scored, ["latent_score"], [0.55, 0.85])[("latent_score",)]
    p55, p85 = q.get(0.55), q.get(0.85)
    tier = (F.when(F.col("latent_score") < F.lit(p55), "Low").when(F.col("latent_score") < F.lit(p85), "Medium")
            .otherwise("High"))
    return scored.select("row_id", "latent_score", tier.alias("tier"))


LATENT_RISK_TIERS_SQL = with_clean("""
, s AS (SELECT row_id, 5.0 * (1.0 - (credit_score - 300) / 550.0) + 3.0 * credit_utilization
          + 1.8 * num_defaults - 0.1 * repayment_history + 2.5 * debt_to_income_ratio
          + CASE employment_status WHEN 'Unemployed' THEN 1.4 WHEN 'Retired' THEN 1.1
                 WHEN 'Self-Employed' THEN 1.0 ELSE 0.85 END AS latent_score FROM clean),
p AS (SELECT quantile_cont(latent_score, 0.55) AS p55, quantile_cont(latent_score, 0.85) AS p85 FROM s)
SELECT row_id, latent_score,
       CASE WHEN latent_score < p55 THEN 'Low' WHEN latent_score < p85 THEN 'Medium' ELSE 'High' END AS tier
FROM s, p""")


def zscore_columns(df: DataFrame, cols, fit: DataFrame | None = None) -> DataFrame:
    """z = (x - mean) / population sd, fitted on ``fit`` (default ``df``); a
    constant column is only centred."""
    fit = df if fit is None else fit
    stats = fit.agg(*[F.avg(c).alias(f"{c}__m") for c in cols],
                    *[F.stddev_pop(c).alias(f"{c}__s") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        centred = F.col(c) - F.lit(m)
        out[f"z_{c}"] = centred / F.lit(s) if s else centred.cast("double")
    return df.withColumns(out)


def zscore_features(spark: SparkSession, base: str) -> DataFrame:
    """The six risk columns of the clean table as z-scores."""
    z = zscore_columns(clean_table(spark, base), RISK6)
    return z.select("row_id", *[f"z_{c}" for c in RISK6])


ZSCORE_FEATURES_SQL = with_clean(", st AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in RISK6) + " FROM clean)\nSELECT row_id, " + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN {c} - m_{c} ELSE ({c} - m_{c}) / s_{c} END AS z_{c}" for c in RISK6)
    + " FROM clean, st")

