"""Portfolio reports over the clean table: the tier, employment, utilization,
age and score-band breakdowns, the headline figures, and the dashboard's
aggregate tables.

Each is one grouped aggregation (partial aggregation before the shuffle, so a
dominant tier or status costs nothing extra). Reports that round "half away
from zero" use SQL ``round``; dashboard tables round half to even as pandas
does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import bands as B
from loanlens.functions import exprs as X
from loanlens.plans.common import clean_table, with_clean

avg, s_um = F.avg, F.sum


def _rows():
    return F.count(F.lit(1))


def _high():
    return F.col("risk_label") == "High"


def _r(c, d):
    return X.round_half_up(c, d)


def _e(c, d):
    return X.round_half_even(c, d)


# ---------------------------------------------------------------- SQL reports

def tier_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Customers per tier and their percentage of the portfolio."""
    counts = clean_table(spark, base).groupBy("risk_label").agg(_rows().alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())   # over the handful of tier rows
    return counts.select("risk_label", "customer_count",
                         _r(F.col("customer_count") * 100.0 / total, 2).alias("percentage"))


TIER_DISTRIBUTION_SQL = with_clean("""
SELECT risk_label, count(*)::BIGINT AS customer_count,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2)::DOUBLE AS percentage
FROM clean GROUP BY risk_label""")


def score_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Mean, lowest and highest credit score per tier."""
    return clean_table(spark, base).groupBy("risk_label").agg(
        _r(avg("credit_score"), 2).alias("avg_credit_score"),
        F.min("credit_score").alias("min_credit_score"),
        F.max("credit_score").alias("max_credit_score"))


SCORE_BY_TIER_SQL = with_clean("""
SELECT risk_label, round(avg(credit_score), 2) AS avg_credit_score,
       min(credit_score) AS min_credit_score, max(credit_score) AS max_credit_score
FROM clean GROUP BY risk_label""")


def income_loan_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Mean income, loan and debt-to-income per tier."""
    return clean_table(spark, base).groupBy("risk_label").agg(
        _r(avg("income"), 2).alias("avg_income"),
        _r(avg("loan_amount"), 2).alias("avg_loan_amount"),
        _r(avg("debt_to_income_ratio"), 4).alias("avg_dti_ratio"))


INCOME_LOAN_BY_TIER_SQL = with_clean("""
SELECT risk_label, round(avg(income), 2) AS avg_income, round(avg(loan_amount), 2) AS avg_loan_amount,
       round(avg(debt_to_income_ratio), 4) AS avg_dti_ratio
FROM clean GROUP BY risk_label""")


def utilization_buckets_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Customers per tier and utilization bucket."""
    return (clean_table(spark, base)
            .groupBy("risk_label", B.utilization_bucket().alias("utilization_bucket"))
            .agg(_rows().alias("count")))


UTILIZATION_BUCKETS_BY_TIER_SQL = with_clean("""
SELECT risk_label,
       CASE WHEN credit_utilization < 0.30 THEN 'Low (<30%)'
            WHEN credit_utilization < 0.60 THEN 'Medium (30-60%)' ELSE 'High (>60%)' END AS utilization_bucket,
       count(*)::BIGINT AS count
FROM clean GROUP BY ALL""")


def high_risk_by_employment(spark: SparkSession, base: str) -> DataFrame:
    """Customers, High-risk customers and High-risk percentage per employment status."""
    g = clean_table(spark, base).groupBy("employment_status").agg(
        _rows().alias("total_customers"), X.count_if(_high()).alias("high_risk_count"))
    return g.withColumn("high_risk_pct", _r(F.col("high_risk_count") * 100.0 / F.col("total_customers"), 2))


HIGH_RISK_BY_EMPLOYMENT_SQL = with_clean("""
SELECT employment_status, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE risk_label = 'High')::BIGINT AS high_risk_count,
       round(count(*) FILTER (WHERE risk_label = 'High') * 100.0 / count(*), 2)::DOUBLE AS high_risk_pct
FROM clean GROUP BY employment_status""")


def repayment_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Mean on-time payments and mean past defaults per tier."""
    return clean_table(spark, base).groupBy("risk_label").agg(
        _r(avg("repayment_history"), 2).alias("avg_ontime_payments"),
        _r(avg("num_defaults"), 2).alias("avg_defaults"))


REPAYMENT_BY_TIER_SQL = with_clean("""
SELECT risk_label, round(avg(repayment_history), 2) AS avg_ontime_payments,
       round(avg(num_defaults), 2) AS avg_defaults
FROM clean GROUP BY risk_label""")


def zero_default_high_risk(spark: SparkSession, base: str) -> DataFrame:
    """High-risk customers who have never defaulted."""
    return clean_table(spark, base).agg(
        X.count_if(_high() & (F.col("num_defaults") == 0)).alias("zero_default_high_risk"))


ZERO_DEFAULT_HIGH_RISK_SQL = with_clean("""
SELECT count(*)::BIGINT AS zero_default_high_risk FROM clean
WHERE risk_label = 'High' AND num_defaults = 0""")


def top_dti_high_risk(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k High-risk customers with the largest debt-to-income (ties by id).

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its own k best rows, so nothing is fully sorted.
    """
    return (clean_table(spark, base).filter(_high())
            .orderBy(F.desc("debt_to_income_ratio"), F.asc("customer_id")).limit(k)
            .select("customer_id", "income", "loan_amount", "credit_score", "debt_to_income_ratio",
                    "risk_label"))


TOP_DTI_HIGH_RISK_SQL = with_clean("""
SELECT customer_id, income, loan_amount, credit_score, debt_to_income_ratio, risk_label
FROM clean WHERE risk_label = 'High'
ORDER BY debt_to_income_ratio DESC, customer_id ASC LIMIT 10""")


def exposure_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """How much has been lent to each tier: loans, total and mean exposure, mean tenure."""
    return clean_table(spark, base).groupBy("risk_label").agg(
        _rows().alias("num_loans"),
        _r(s_um("loan_amount"), 2).alias("total_exposure"),
        _r(avg("loan_amount"), 2).alias("avg_loan_amount"),
        _r(avg("loan_tenure"), 1).alias("avg_tenure_months"))


EXPOSURE_BY_TIER_SQL = with_clean("""
SELECT risk_label, count(*)::BIGINT AS num_loans, round(sum(loan_amount), 2) AS total_exposure,
       round(avg(loan_amount), 2) AS avg_loan_amount, round(avg(loan_tenure), 1) AS avg_tenure_months
FROM clean GROUP BY risk_label""")


def emi_stress_by_tier(spark: SparkSession, base: str, limit: float = 0.40) -> DataFrame:
    """Customers per tier whose instalment exceeds ``limit`` of monthly income."""
    return (clean_table(spark, base).filter(F.col("emi_to_income_ratio") > limit)
            .groupBy("risk_label").agg(_rows().alias("stressed_customers")))


EMI_STRESS_BY_TIER_SQL = with_clean("""
SELECT risk_label, count(*)::BIGINT AS stressed_customers FROM clean
WHERE emi_to_income_ratio > 0.40 GROUP BY risk_label""")


def age_group_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Customers per age group and tier."""
    return (clean_table(spark, base).groupBy(B.age_group_case().alias("age_group"), "risk_label")
            .agg(_rows().alias("count")))


AGE_GROUP_BY_TIER_SQL = with_clean("""
SELECT CASE WHEN age BETWEEN 21 AND 30 THEN '21-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
            WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END AS age_group,
       risk_label, count(*)::BIGINT AS count
FROM clean GROUP BY ALL""")


def defaults_by_score_band(spark: SparkSession, base: str) -> DataFrame:
    """Customers, mean defaults and High-risk share per credit-score band."""
    g = clean_table(spark, base).groupBy(B.score_band_case().alias("credit_band")).agg(
        _rows().alias("customers"), _r(avg("num_defaults"), 2).alias("avg_defaults"),
        X.count_if(_high()).alias("_high"))
    return g.select("credit_band", "customers", "avg_defaults",
                    _r(F.col("_high") * 100.0 / F.col("customers"), 2).alias("high_risk_pct"))


DEFAULTS_BY_SCORE_BAND_SQL = with_clean("""
SELECT CASE WHEN credit_score < 500 THEN 'Very Poor (<500)' WHEN credit_score < 600 THEN 'Poor (500-599)'
            WHEN credit_score < 670 THEN 'Fair (600-669)' WHEN credit_score < 740 THEN 'Good (670-739)'
            WHEN credit_score < 800 THEN 'Very Good (740-799)' ELSE 'Exceptional (800+)' END AS credit_band,
       count(*)::BIGINT AS customers, round(avg(num_defaults), 2) AS avg_defaults,
       round(count(*) FILTER (WHERE risk_label = 'High') * 100.0 / count(*), 2)::DOUBLE AS high_risk_pct
FROM clean GROUP BY 1""")


def portfolio_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the clean portfolio."""
    return clean_table(spark, base).agg(
        _rows().alias("total_customers"),
        _r(avg("credit_score"), 1).alias("avg_credit_score"),
        _r(avg("income"), 2).alias("avg_income"),
        _r(avg("credit_utilization") * 100.0, 2).alias("avg_utilization_pct"),
        _r(avg("num_defaults"), 2).alias("avg_defaults"),
        X.count_if(_high()).alias("total_high_risk"),
        _r(s_um("loan_amount"), 2).alias("total_loan_portfolio"))


PORTFOLIO_KPIS_SQL = with_clean("""
SELECT count(*)::BIGINT AS total_customers, round(avg(credit_score), 1) AS avg_credit_score,
       round(avg(income), 2) AS avg_income, round(avg(credit_utilization) * 100.0, 2) AS avg_utilization_pct,
       round(avg(num_defaults), 2) AS avg_defaults,
       count(*) FILTER (WHERE risk_label = 'High')::BIGINT AS total_high_risk,
       round(sum(loan_amount), 2) AS total_loan_portfolio
FROM clean""")


# ------------------------------------------------------------ dashboard tables
# These also accept the clean table directly, so a build job can compute them
# from the exact table it has just stored.

def _source(spark, base, clean):
    return clean if clean is not None else clean_table(spark, base)


def utilization_summary(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """Per tier: customers, mean utilization and the low/medium/high utilization shares."""
    u = F.col("credit_utilization")
    g = _source(spark, base, clean).groupBy("risk_label").agg(
        _rows().alias("customers"), avg(u).alias("m"),
        X.count_if(u < 0.3).alias("lo"), X.count_if((u >= 0.3) & (u < 0.6)).alias("mid"),
        X.count_if(u >= 0.6).alias("hi"))

    def pct(c):
        return _e(F.col(c) * 100.0 / F.col("customers"), 2)

    return g.select("risk_label", "customers", _e(F.col("m"), 2).alias("avg_utilization"),
                    pct("lo").alias("low_util_pct"), pct("mid").alias("med_util_pct"),
                    pct("hi").alias("high_util_pct"))


def _even(expr: str, d: int) -> str:
    return f"round_even(({expr}) * {10.0 ** d}, 0) / {10.0 ** d}"


UTILIZATION_SUMMARY_SQL = with_clean(f"""
SELECT risk_label, count(*)::BIGINT AS customers, {_even('avg(credit_utilization)', 2)} AS avg_utilization,
  {_even('count(*) FILTER (WHERE credit_utilization < 0.3) * 100.0 / count(*)', 2)} AS low_util_pct,
  {_even('count(*) FILTER (WHERE credit_utilization >= 0.3 AND credit_utilization < 0.6) * 100.0 / count(*)', 2)}
    AS med_util_pct,
  {_even('count(*) FILTER (WHERE credit_utilization >= 0.6) * 100.0 / count(*)', 2)} AS high_util_pct
FROM clean GROUP BY risk_label""")


def utilization_kpis(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """Mean utilization percent, customers above 60% utilization, total lent."""
    return _source(spark, base, clean).agg(
        _e(avg("credit_utilization") * 100.0, 1).alias("avg_utilization_pct"),
        X.count_if(F.col("credit_utilization") > 0.6).alias("high_util_customers"),
        _e(s_um("loan_amount"), 0).alias("total_portfolio"))


UTILIZATION_KPIS_SQL = with_clean(f"""
SELECT {_even('avg(credit_utilization) * 100.0', 1)} AS avg_utilization_pct,
       count(*) FILTER (WHERE credit_utilization > 0.6)::BIGINT AS high_util_customers,
       {_even('sum(loan_amount)', 0)} AS total_portfolio
FROM clean""")


def repayment_summary(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """Per repayment band: customers, mean score and defaults, High-risk percent."""
    g = (_source(spark, base, clean).withColumn("repayment_band", B.repayment_band())
         .filter(F.col("repayment_band").isNotNull())
         .groupBy("repayment_band").agg(_rows().alias("customers"), avg("credit_score").alias("s"),
                                        avg("num_defaults").alias("d"), X.count_if(_high()).alias("h")))
    return g.select("repayment_band", "customers", _e(F.col("s"), 2).alias("avg_credit_score"),
                    _e(F.col("d"), 2).alias("avg_defaults"),
                    _e(F.col("h") * 100.0 / F.col("customers"), 2).alias("high_risk_pct"))


REPAYMENT_SUMMARY_SQL = with_clean(f"""
SELECT repayment_band, count(*)::BIGINT AS customers, {_even('avg(credit_score)', 2)} AS avg_credit_score,
       {_even('avg(num_defaults)', 2)} AS avg_defaults,
       {_even("count(*) FILTER (WHERE risk_label = 'High') * 100.0 / count(*)", 2)} AS high_risk_pct
FROM (SELECT *, CASE WHEN repayment_history >= 0 AND repayment_history <= 8 THEN 'Poor (0-8)'
                     WHEN repayment_history > 8 AND repayment_history <= 16 THEN 'Fair (9-16)'
                     WHEN repayment_history > 16 AND repayment_history <= 20 THEN 'Good (17-20)'
                     WHEN repayment_history > 20 AND repayment_history <= 24 THEN 'Excellent (21-24)'
                END AS repayment_band FROM clean)
WHERE repayment_band IS NOT NULL GROUP BY repayment_band""")


def defaults_distribution(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """Customers per number of past defaults."""
    return _source(spark, base, clean).groupBy("num_defaults").agg(_rows().alias("customers"))


DEFAULTS_DISTRIBUTION_SQL = with_clean("""
SELECT num_defaults, count(*)::BIGINT AS customers FROM clean GROUP BY num_defaults""")


def tier_summary(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """The full per-tier summary, in display order (tier_code)."""
    g = _source(spark, base, clean).groupBy("risk_label").agg(
        _rows().alias("customers"), avg("credit_score").alias("s"), avg("income").alias("i"),
        avg("debt_to_income_ratio").alias("dti"), avg("credit_utilization").alias("u"),
        avg("num_defaults").alias("d"), s_um("loan_amount").alias("t"))
    return g.select("risk_label", X.tier_code("risk_label").alias("tier_code"), "customers",
                    _e(F.col("s"), 2).alias("avg_credit_score"), _e(F.col("i"), 2).alias("avg_income"),
                    _e(F.col("dti"), 2).alias("avg_dti"), _e(F.col("u"), 2).alias("avg_utilization"),
                    _e(F.col("d"), 2).alias("avg_defaults"), _e(F.col("t"), 2).alias("total_loan"))


TIER_SUMMARY_SQL = with_clean(f"""
SELECT risk_label,
       CAST(CASE risk_label WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER) AS tier_code,
       count(*)::BIGINT AS customers, {_even('avg(credit_score)', 2)} AS avg_credit_score,
       {_even('avg(income)', 2)} AS avg_income, {_even('avg(debt_to_income_ratio)', 2)} AS avg_dti,
       {_even('avg(credit_utilization)', 2)} AS avg_utilization, {_even('avg(num_defaults)', 2)} AS avg_defaults,
       {_even('sum(loan_amount)', 2)} AS total_loan
FROM clean GROUP BY risk_label""")


def risk_kpis(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """Customers, High-risk count, portfolio at risk, mean score, income and DTI."""
    return _source(spark, base, clean).agg(
        _rows().alias("total_customers"), X.count_if(_high()).alias("high_risk_count"),
        _e(F.coalesce(s_um(F.when(_high(), F.col("loan_amount"))), F.lit(0.0)), 0).alias("portfolio_at_risk"),
        _e(avg("credit_score"), 0).alias("avg_credit_score"),
        _e(avg("income"), 0).alias("avg_income"),
        _e(avg("debt_to_income_ratio"), 3).alias("avg_dti"))


RISK_KPIS_SQL = with_clean(f"""
SELECT count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE risk_label = 'High')::BIGINT AS high_risk_count,
       {_even("coalesce(sum(loan_amount) FILTER (WHERE risk_label = 'High'), 0.0)", 0)} AS portfolio_at_risk,
       {_even('avg(credit_score)', 0)} AS avg_credit_score, {_even('avg(income)', 0)} AS avg_income,
       {_even('avg(debt_to_income_ratio)', 3)} AS avg_dti
FROM clean""")


def score_band_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dashboard score band: mean defaults, High-risk percent, customers (unrounded)."""
    g = (clean_table(spark, base).withColumn("score_band", B.score_band_cut())
         .filter(F.col("score_band").isNotNull())
         .groupBy("score_band").agg(avg("num_defaults").alias("avg_defaults"),
                                    X.count_if(_high()).alias("h"), _rows().alias("customers")))
    return g.select("score_band", "avg_defaults",
                    (F.col("h") * 100.0 / F.col("customers")).alias("high_risk_pct"), "customers")


SCORE_BAND_SUMMARY_SQL = with_clean("""
SELECT score_band, avg(num_defaults) AS avg_defaults,
       count(*) FILTER (WHERE risk_label = 'High') * 100.0 / count(*) AS high_risk_pct,
       count(*)::BIGINT AS customers
FROM (SELECT *, CASE WHEN credit_score > 299 AND credit_score <= 499 THEN 'Very Poor (<500)'
                     WHEN credit_score > 499 AND credit_score <= 579 THEN 'Poor (500-579)'
                     WHEN credit_score > 579 AND credit_score <= 669 THEN 'Fair (580-669)'
                     WHEN credit_score > 669 AND credit_score <= 739 THEN 'Good (670-739)'
                     WHEN credit_score > 739 AND credit_score <= 799 THEN 'Very Good (740-799)'
                     WHEN credit_score > 799 AND credit_score <= 851 THEN 'Exceptional (800+)'
                END AS score_band FROM clean)
WHERE score_band IS NOT NULL GROUP BY score_band""")


def headline_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's headline cards, unrounded."""
    g = clean_table(spark, base).agg(
        _rows().alias("total_customers"), avg("credit_score").alias("avg_credit_score"),
        (avg("income") / 1000.0).alias("avg_income_k"), X.count_if(_high()).alias("high_risk_count"),
        (s_um("loan_amount") / 1e6).alias("exposure_m"))
    return g.select("total_customers", "avg_credit_score", "avg_income_k", "high_risk_count",
                    (F.col("high_risk_count") * 100.0 / F.col("total_customers")).alias("high_risk_pct"),
                    "exposure_m")


HEADLINE_KPIS_SQL = with_clean("""
SELECT count(*)::BIGINT AS total_customers, avg(credit_score) AS avg_credit_score,
       avg(income) / 1000.0 AS avg_income_k,
       count(*) FILTER (WHERE risk_label = 'High')::BIGINT AS high_risk_count,
       count(*) FILTER (WHERE risk_label = 'High') * 100.0 / count(*) AS high_risk_pct,
       sum(loan_amount) / 1000000.0 AS exposure_m
FROM clean""")


def key_findings(spark: SparkSession, base: str) -> DataFrame:
    """The analysis summary figures, unrounded."""
    g = clean_table(spark, base).agg(
        _rows().alias("total_customers"), avg("credit_score").alias("avg_credit_score"),
        avg("income").alias("avg_income"), (avg("credit_utilization") * 100.0).alias("avg_utilization_pct"),
        X.count_if(_high()).alias("high_risk_count"), s_um("loan_amount").alias("total_exposure"),
        F.coalesce(s_um(F.when(_high(), F.col("loan_amount"))), F.lit(0.0)).alias("high_risk_exposure"))
    return g.select("total_customers", "avg_credit_score", "avg_income", "avg_utilization_pct",
                    "high_risk_count",
                    (F.col("high_risk_count") * 100.0 / F.col("total_customers")).alias("high_risk_pct"),
                    "total_exposure", "high_risk_exposure")


KEY_FINDINGS_SQL = with_clean("""
SELECT count(*)::BIGINT AS total_customers, avg(credit_score) AS avg_credit_score, avg(income) AS avg_income,
       avg(credit_utilization) * 100.0 AS avg_utilization_pct,
       count(*) FILTER (WHERE risk_label = 'High')::BIGINT AS high_risk_count,
       count(*) FILTER (WHERE risk_label = 'High') * 100.0 / count(*) AS high_risk_pct,
       sum(loan_amount) AS total_exposure,
       coalesce(sum(loan_amount) FILTER (WHERE risk_label = 'High'), 0.0) AS high_risk_exposure
FROM clean""")


# The six tables the dashboard front end reads, by name.
DASHBOARD_TABLES = {
    "utilization_summary": utilization_summary,
    "utilization_kpis": utilization_kpis,
    "repayment_summary": repayment_summary,
    "defaults_distribution": defaults_distribution,
    "tier_summary": tier_summary,
    "risk_kpis": risk_kpis,
}
