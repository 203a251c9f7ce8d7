"""Incoming scoring requests: the current version of each request, the model
features the form inputs give, risk factors and warning flags, where each
applicant sits against the portfolio, and the maintained table of latest
requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import exprs as X
from loanlens.functions.policy import flags_array, risk_factor_columns
from loanlens.operators.latest import latest_per_id
from loanlens.plans.common import clean_table, with_clean
from loanlens.session import work_path
from loanlens.sources import buckets, store
from loanlens.sources.tables import APPLICATION_SCHEMA, read_applications, table_path

APPLICATION_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]
FEATURES = ["age", "income", "loan_amount", "loan_tenure", "credit_score", "credit_utilization",
            "repayment_history", "num_defaults", "debt_to_income_ratio", "monthly_emi",
            "emi_to_income_ratio", "employment_encoded"]


def latest_applications(spark: SparkSession, base: str) -> DataFrame:
    return latest_per_id(read_applications(spark, base))


def status_encoding(clean: DataFrame) -> list[str]:
    """Distinct clean statuses in code-point order; the position is the code."""
    values = [r[0] for r in clean.select("employment_status").distinct().collect() if r[0] is not None]
    return sorted(values)


def encode_status(c: Column, vocabulary: list[str]) -> Column:
    """Status to its code in ``vocabulary``; unknown values give null."""
    if not vocabulary:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[x for i, v in enumerate(vocabulary) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(mapping, c).cast("int")


def with_status_code(df: DataFrame, vocabulary: list[str], status: str = "employment_status",
                     out: str = "employment_encoded") -> DataFrame:
    """Add the status code column by a join with the table of codes; unknown values give null.

    The codes are part of the plan, so Spark knows their size and broadcasts them if they are few.
    """
    names = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    codes = df.sparkSession.range(1).select(F.posexplode(names).alias(out, "_status"))
    return df.join(codes, df[status] == codes["_status"], "left").drop("_status")


def form_ratios(apps: DataFrame) -> DataFrame:
    """Debt-to-income (not clipped), instalment and its share of income from the form inputs.

    Adds the tidy ``employment_status``; every input column is kept.
    """
    emi = X.monthly_emi()
    out = apps.withColumns({
        "employment_status": X.standardize_text("employment_status"),
        "debt_to_income_ratio": X.debt_to_income(),
        "monthly_emi": emi,
    })
    return out.withColumn("emi_to_income_ratio", X.emi_to_income("monthly_emi"))


def features_from_form(apps: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The twelve model features: the form inputs, their ratios and the status code."""
    return with_status_code(form_ratios(apps), vocabulary)


def application_features(spark: SparkSession, base: str) -> DataFrame:
    """Latest applications with features, tidy status and customer id."""
    vocab = status_encoding(clean_table(spark, base))
    return features_from_form(latest_applications(spark, base), vocab)


def applicant_features(spark: SparkSession, base: str) -> DataFrame:
    """Each application's twelve model features, ready for scoring."""
    return application_features(spark, base).select("application_id", *FEATURES)


# Among rows of one request with the same received_at, ``latest_per_id`` keeps
# the largest by the remaining columns in table order, non-null first; the
# DuckDB statements use the same order so the choice is the same.
_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in APPLICATION_COLUMNS if c not in ("application_id",
                                                                                     "received_at"))


def _duck_latest() -> str:
    return f"""latest AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC, {_TIE_ORDER}) = 1)"""


def _duck_features() -> str:
    from loanlens.plans.common import duck_tidy
    return f"""vocab AS (
  SELECT employment_status AS s, (row_number() OVER (ORDER BY employment_status) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT employment_status FROM clean)),
feat AS (
  SELECT l.application_id, l.customer_id, l.age, l.income, l.loan_amount, l.loan_tenure, l.credit_score,
         l.credit_utilization, l.repayment_history, l.num_defaults,
         round_even(l.loan_amount / NULLIF(l.income, 0) * 10000.0, 0) / 10000.0 AS debt_to_income_ratio,
         round_even(l.loan_amount / NULLIF(l.loan_tenure, 0) * 100.0, 0) / 100.0 AS monthly_emi,
         {duck_tidy('l.employment_status')} AS employment_status
  FROM latest l),
feat2 AS (
  SELECT f.*, round_even(monthly_emi / NULLIF(income / 12.0, 0) * 10000.0, 0) / 10000.0 AS emi_to_income_ratio,
         v.code AS employment_encoded
  FROM feat f LEFT JOIN vocab v ON f.employment_status = v.s)"""


APPLICANT_FEATURES_SQL = with_clean(f""", {_duck_latest()}, {_duck_features()}
SELECT application_id, age, income, loan_amount, loan_tenure, credit_score, credit_utilization,
       repayment_history, num_defaults, debt_to_income_ratio, monthly_emi, emi_to_income_ratio,
       employment_encoded
FROM feat2""")


def risk_factors(spark: SparkSession, base: str) -> DataFrame:
    """Six 0..1 risk factors per application."""
    feats = form_ratios(latest_applications(spark, base))
    return feats.select("application_id", *[c.alias(n) for n, c in risk_factor_columns().items()])


RISK_FACTORS_SQL = with_clean(f""", {_duck_latest()}, {_duck_features()}
SELECT application_id, 1 - (credit_score - 300) / 550.0 AS score_risk,
       credit_utilization AS utilization_risk,
       CASE WHEN num_defaults IS NULL THEN NULL ELSE least(num_defaults / 5.0, 1.0) END AS default_risk,
       1 - repayment_history / 24.0 AS repayment_risk,
       CASE WHEN debt_to_income_ratio IS NULL THEN NULL ELSE least(debt_to_income_ratio / 3.0, 1.0) END AS dti_risk,
       CASE WHEN emi_to_income_ratio IS NULL THEN NULL ELSE least(emi_to_income_ratio / 0.6, 1.0) END AS emi_risk
FROM feat2""")


def with_flags(feats: DataFrame) -> DataFrame:
    return feats.withColumn("flags", flags_array())


def risk_flags(spark: SparkSession, base: str) -> DataFrame:
    """One row per raised flag: factor, severity and a message naming the value."""
    flagged = with_flags(form_ratios(latest_applications(spark, base)))
    return flagged.select("application_id", F.inline("flags"))


_DUCK_FLAGS = """flags AS (
  SELECT application_id, 'utilization' AS factor,
         CASE WHEN credit_utilization > 0.60 THEN 'CRITICAL' WHEN credit_utilization > 0.40 THEN 'WARNING' END AS severity
  FROM feat2
  UNION ALL SELECT application_id, 'score',
         CASE WHEN credit_score < 500 THEN 'CRITICAL' WHEN credit_score < 580 THEN 'WARNING' END FROM feat2
  UNION ALL SELECT application_id, 'defaults',
         CASE WHEN num_defaults >= 2 THEN 'CRITICAL' WHEN num_defaults = 1 THEN 'WARNING' END FROM feat2
  UNION ALL SELECT application_id, 'dti',
         CASE WHEN debt_to_income_ratio > 2 THEN 'CRITICAL' WHEN debt_to_income_ratio > 1 THEN 'WARNING' END
  FROM feat2
  UNION ALL SELECT application_id, 'emi',
         CASE WHEN emi_to_income_ratio > 0.50 THEN 'CRITICAL' WHEN emi_to_income_ratio > 0.35 THEN 'WARNING' END
  FROM feat2
  UNION ALL SELECT application_id, 'repayment',
         CASE WHEN repayment_history < 12 THEN 'CRITICAL' WHEN repayment_history < 18 THEN 'WARNING' END FROM feat2
  UNION ALL SELECT application_id, 'employment',
         CASE WHEN employment_status = 'Unemployed' THEN 'WARNING' END FROM feat2)"""


def flag_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flag and critical-flag counts per application; clear when none."""
    flagged = with_flags(form_ratios(latest_applications(spark, base)))
    n = F.size("flags")
    crit = F.size(F.filter("flags", lambda f: f["severity"] == "CRITICAL"))
    return flagged.select("application_id", n.alias("flag_count"), crit.alias("critical_count"),
                          (n == 0).alias("clear"))


FLAG_SUMMARY_SQL = with_clean(f""", {_duck_latest()}, {_duck_features()}, {_DUCK_FLAGS}
SELECT application_id, count(severity)::INTEGER AS flag_count,
       count(*) FILTER (WHERE severity = 'CRITICAL')::INTEGER AS critical_count,
       count(severity) = 0 AS clear
FROM flags GROUP BY application_id""")


def portfolio_position(spark: SparkSession, base: str) -> DataFrame:
    """Each application's quadrant (score 580, utilization 60%) and the tier mix
    of portfolio customers in that quadrant.

    The portfolio is reduced to four quadrant rows before the join, so the
    join side has a proven size of four.
    """
    def quadrant(df):
        return df.withColumns({"low_score": F.col("credit_score") < 580,
                               "high_utilization": F.col("credit_utilization") > 0.60})

    port = (quadrant(clean_table(spark, base)).groupBy("low_score", "high_utilization")
            .agg(F.count(F.lit(1)).alias("portfolio_rows"),
                 *[X.count_if(F.col("risk_label") == t).alias(t) for t in X.TIERS]))
    port = port.select("low_score", "high_utilization", "portfolio_rows",
                       *[(F.col(t) / F.col("portfolio_rows")).alias(f"{t.lower()}_share") for t in X.TIERS])
    apps = quadrant(latest_applications(spark, base).filter(
        F.col("credit_score").isNotNull() & F.col("credit_utilization").isNotNull() & ~F.isnan("credit_utilization")))
    joined = apps.join(F.broadcast(port), ["low_score", "high_utilization"], "left")
    return joined.select("application_id", "low_score", "high_utilization",
                         F.coalesce("portfolio_rows", F.lit(0)).cast("long").alias("portfolio_rows"),
                         "low_share", "medium_share", "high_share")


PORTFOLIO_POSITION_SQL = with_clean(f""", {_duck_latest()},
port AS (
  SELECT credit_score < 580 AS low_score, credit_utilization > 0.60 AS high_utilization, count(*) AS n,
         count(*) FILTER (WHERE risk_label = 'Low') / count(*) AS low_share,
         count(*) FILTER (WHERE risk_label = 'Medium') / count(*) AS medium_share,
         count(*) FILTER (WHERE risk_label = 'High') / count(*) AS high_share
  FROM clean GROUP BY ALL)
SELECT l.application_id, l.credit_score < 580 AS low_score, l.credit_utilization > 0.60 AS high_utilization,
       coalesce(p.n, 0)::BIGINT AS portfolio_rows, p.low_share, p.medium_share, p.high_share
FROM latest l LEFT JOIN port p
  ON p.low_score = (l.credit_score < 580) AND p.high_utilization = (l.credit_utilization > 0.60)
WHERE l.credit_score IS NOT NULL AND l.credit_utilization IS NOT NULL AND NOT isnan(l.credit_utilization)""")


# ------------------------------------------------------------ latest-request table

def upsert_batch(spark: SparkSession, root: str, batch: DataFrame) -> list[int]:
    """Merge one batch into the stored table under ``root``; returns the buckets that it changed.

    A row replaces an id's row only if it brings a later received_at, so batches
    may come in any order and more than once.
    """
    return buckets.merge(spark, root, batch.select(*APPLICATION_COLUMNS), "application_id", "received_at")


def upsert_latest_applications(spark: SparkSession, base: str) -> DataFrame:
    """Replay the stored requests in received_at order, one calendar month per
    batch, merging each into the maintained latest-request table."""
    apps = read_applications(spark, base)
    months = [r[0] for r in apps.select(F.date_trunc("month", "received_at").alias("m"))
              .distinct().orderBy("m").collect()]
    root = work_path(spark, "latest_applications",
                     store.input_fingerprint(spark, table_path(base, "applications")))
    for start in months:
        batch = apps.filter(F.date_trunc("month", "received_at") == F.lit(start))
        upsert_batch(spark, root, batch)
    final = buckets.read(spark, root)
    return apps.limit(0) if final is None else final.select(*APPLICATION_COLUMNS)


UPSERT_LATEST_APPLICATIONS_SQL = f"""
SELECT application_id, customer_id, submitted_at, received_at, age, income, loan_amount, loan_tenure,
       credit_score, credit_utilization, repayment_history, num_defaults, employment_status
FROM applications
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC, {_TIE_ORDER}) = 1"""


# ------------------------------------------------------------ monitoring

def arrival_latency_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Per month of submission: requests, distinct request ids, re-deliveries
    and corrections, and how late requests arrive (over 1 hour, over 3 days,
    the largest delay in hours). It tells how late the assessment stream must
    still accept a request."""
    apps = read_applications(spark, base)
    delay_h = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 3.6e9
    per_id = apps.groupBy("application_id").agg(
        F.min("submitted_at").alias("first_submitted"), F.count(F.lit(1)).alias("n"),
        F.countDistinct("loan_amount", "loan_tenure").alias("versions"))
    month = F.date_format(X.utc_day("submitted_at"), "yyyy-MM")
    rows = apps.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        X.count_if(delay_h > 1).alias("over_1h"),
        X.count_if(delay_h > 72).alias("over_3d"),
        F.max(delay_h).alias("max_delay_hours"))
    ids = per_id.groupBy(F.date_format(X.utc_day("first_submitted"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum(F.col("n") - 1).cast("long").alias("repeat_rows"),
        X.count_if(F.col("versions") > 1).alias("corrected_ids"))
    return rows.join(ids, "month", "left").select(
        "month", "requests", "distinct_ids", "repeat_rows", "corrected_ids", "over_1h", "over_3d",
        "max_delay_hours")


ARRIVAL_LATENCY_BY_MONTH_SQL = """
WITH a AS (SELECT *, (epoch_us(received_at) - epoch_us(submitted_at)) / 3.6e9 AS delay_h FROM applications),
rows AS (
  SELECT strftime(timezone('UTC', submitted_at), '%Y-%m') AS month, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE delay_h > 1)::BIGINT AS over_1h,
         count(*) FILTER (WHERE delay_h > 72)::BIGINT AS over_3d, max(delay_h) AS max_delay_hours
  FROM a GROUP BY 1),
per_id AS (
  SELECT application_id, min(submitted_at) AS first_submitted, count(*) AS n,
         count(DISTINCT (loan_amount, loan_tenure)) AS versions
  FROM applications GROUP BY application_id),
ids AS (
  SELECT strftime(timezone('UTC', first_submitted), '%Y-%m') AS month, count(*)::BIGINT AS distinct_ids,
         sum(n - 1)::BIGINT AS repeat_rows, count(*) FILTER (WHERE versions > 1)::BIGINT AS corrected_ids
  FROM per_id GROUP BY 1)
SELECT month, requests, distinct_ids, repeat_rows, corrected_ids, over_1h, over_3d, max_delay_hours
FROM rows LEFT JOIN ids USING (month)"""


def request_concentration(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k customers sending the most requests, with their share of all
    requests and distinct request ids: the hot keys every per-customer step
    must absorb. A top-k report; counts come from a partial aggregation."""
    apps = read_applications(spark, base)
    counts = apps.groupBy("customer_id").agg(F.count(F.lit(1)).alias("requests"),
                                             F.countDistinct("application_id").alias("distinct_ids"))
    total = apps.count()
    return (counts.orderBy(F.desc("requests"), F.asc("customer_id")).limit(k)
            .select("customer_id", "requests", "distinct_ids",
                    (F.col("requests") / F.lit(float(total))).alias("share")))


REQUEST_CONCENTRATION_SQL = """
SELECT customer_id, count(*)::BIGINT AS requests, count(DISTINCT application_id)::BIGINT AS distinct_ids,
       count(*) / (SELECT count(*) FROM applications) AS share
FROM applications GROUP BY customer_id ORDER BY requests DESC, customer_id ASC LIMIT 20"""
