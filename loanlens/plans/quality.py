"""Data-quality checks on the raw applicant table and the cleaning steps as
queries: what is missing, duplicated or out of range, what cleaning fills,
trims, tidies and rejects, and what it removed overall.

Each query takes (spark, base folder). Where a DuckDB statement over the same
tables states the result, it sits beside the query as ``<NAME>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import exprs as X
from loanlens.operators import cleaning as C
from loanlens.plans.common import CLEAN_CTES, clean_build, duck_tidy
from loanlens.sources.tables import read_applicants


def record_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the incoming applicant table, before any cleaning."""
    return read_applicants(spark, base).agg(F.count(F.lit(1)).alias("total_records"))


RECORD_COUNT_SQL = "SELECT count(*)::BIGINT AS total_records FROM applicants"


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """SQL nulls in the five watched columns (NaN and blank text are not null)."""
    raw = read_applicants(spark, base)
    cols = {"null_credit_score": "credit_score", "null_income": "income",
            "null_utilization": "credit_utilization", "null_repayment": "repayment_history",
            "null_risk_label": "risk_label"}
    return raw.agg(*[X.count_if(F.col(c).isNull()).alias(name) for name, c in cols.items()])


NULL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE credit_score IS NULL)::BIGINT AS null_credit_score,
       count(*) FILTER (WHERE income IS NULL)::BIGINT AS null_income,
       count(*) FILTER (WHERE credit_utilization IS NULL)::BIGINT AS null_utilization,
       count(*) FILTER (WHERE repayment_history IS NULL)::BIGINT AS null_repayment,
       count(*) FILTER (WHERE risk_label IS NULL)::BIGINT AS null_risk_label
FROM applicants"""


def invalid_scores(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a credit score outside 300..850 (nulls not counted)."""
    s = F.col("credit_score")
    return read_applicants(spark, base).agg(X.count_if((s < 300) | (s > 850)).alias("invalid_credit_scores"))


INVALID_SCORES_SQL = """
SELECT count(*)::BIGINT AS invalid_credit_scores FROM applicants
WHERE credit_score < 300 OR credit_score > 850"""


def invalid_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Rows with utilization outside 0..1; NaN is invalid, null is not counted."""
    u = F.col("credit_utilization")
    return read_applicants(spark, base).agg(
        X.count_if((u < 0) | (u > 1) | F.isnan(u)).alias("invalid_utilization"))


INVALID_UTILIZATION_SQL = """
SELECT count(*)::BIGINT AS invalid_utilization FROM applicants
WHERE credit_utilization < 0 OR credit_utilization > 1 OR isnan(credit_utilization)"""


def duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids seen in two or more rows, with how often each occurs."""
    return (read_applicants(spark, base).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


DUPLICATE_IDS_SQL = """
SELECT customer_id, count(*)::BIGINT AS occurrences FROM applicants
GROUP BY customer_id HAVING count(*) > 1"""


def missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Columns with missing values (null, or NaN in doubles): count and percent."""
    raw = read_applicants(spark, base)
    counts = C.missing_counts(raw)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count"))
                      for c in raw.columns])
    return (counts.select("_rows", F.inline(pairs))
            .filter(F.col("missing_count") > 0)
            .select("column_name", "missing_count",
                    (F.col("missing_count") * 100.0 / F.col("_rows")).alias("missing_pct")))


def _missing_sql() -> str:
    doubles = set(C.DOUBLE_COLUMNS)
    parts = []
    for c in C.RAW_COLUMNS:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in doubles else "")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond})::BIGINT AS missing_count, "
                     f"count(*) AS n FROM applicants")
    body = "\nUNION ALL ".join(parts)
    return (f"SELECT column_name, missing_count, missing_count * 100.0 / n AS missing_pct "
            f"FROM ({body}) WHERE missing_count > 0")


MISSING_REPORT_SQL = _missing_sql()


def dedup_first_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's first row in file order, all columns unchanged."""
    return C.dedup_first(read_applicants(spark, base))


DEDUP_FIRST_BY_CUSTOMER_SQL = """
SELECT * FROM applicants
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1"""


def impute_medians(spark: SparkSession, base: str) -> DataFrame:
    """Exact medians that fill the four gappy columns, and how many values each fills."""
    build = clean_build(spark, base)
    nulls = C.missing_counts(build.deduped, C.IMPUTED_COLUMNS).first()
    rows = [(c, None if build.medians[c] is None else float(build.medians[c]), int(nulls[c]))
            for c in C.IMPUTED_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, median double, filled bigint")


IMPUTE_MEDIANS_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'income' AS column_name, (SELECT m_income FROM medians) AS median,
       count(*) FILTER (WHERE income IS NULL)::BIGINT AS filled FROM denan
UNION ALL SELECT 'credit_score', (SELECT m_score FROM medians),
       count(*) FILTER (WHERE credit_score IS NULL)::BIGINT FROM denan
UNION ALL SELECT 'credit_utilization', (SELECT m_util FROM medians),
       count(*) FILTER (WHERE credit_utilization IS NULL)::BIGINT FROM denan
UNION ALL SELECT 'repayment_history', (SELECT m_repay FROM medians),
       count(*) FILTER (WHERE repayment_history IS NULL)::BIGINT FROM denan"""


def trim_report(df: DataFrame, steps) -> list[tuple]:
    """(column, lower, upper, rows_in, rows_kept) for sequential trims of ``df``."""
    out = []
    for step in steps:
        c = F.col(step.column_name)
        kept = c.between(F.lit(step.lower), F.lit(step.upper)) if step.lower is not None else F.lit(False)
        r = df.agg(F.count(F.lit(1)).alias("n"), X.count_if(kept).alias("k")).first()
        out.append((step.column_name, step.lower, step.upper, int(r["n"]), int(r["k"])))
        df = C.keep_between(df, step)
    return out


TRIM_SCHEMA = "column_name string, lower double, upper double, rows_in bigint, rows_kept bigint"


def trim_income_loan_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """P1/P99 bounds of income, then of loan amount over the income survivors."""
    build = clean_build(spark, base)
    return spark.createDataFrame(trim_report(build.filled, build.trims), TRIM_SCHEMA)


TRIM_INCOME_LOAN_QUANTILES_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'income' AS column_name, lo AS lower, hi AS upper, rows_in::BIGINT AS rows_in,
       (SELECT count(*) FROM income_kept)::BIGINT AS rows_kept FROM income_bounds
UNION ALL
SELECT 'loan_amount', lo, hi, rows_in::BIGINT, (SELECT count(*) FROM trimmed)::BIGINT FROM loan_bounds"""


def standardize_categories(spark: SparkSession, base: str) -> DataFrame:
    """Every raw spelling of status and tier with its tidy form and row count."""
    raw = read_applicants(spark, base)
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                             for c in C.TEXT_COLUMNS]))
    counted = (raw.select(kv.alias("kv")).select("kv.*")
               .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    return counted.select("column_name", "raw_value", X.standardize_text("raw_value").alias("clean_value"),
                          "rows")


STANDARDIZE_CATEGORIES_SQL = f"""
SELECT column_name, raw_value, {duck_tidy('raw_value')} AS clean_value, count(*)::BIGINT AS rows
FROM (SELECT 'employment_status' AS column_name, employment_status AS raw_value FROM applicants
      UNION ALL SELECT 'risk_label', risk_label FROM applicants)
GROUP BY column_name, raw_value"""


def validate_rules(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Rows breaking each of the nine rules, after the fill, trim and tidy steps.

    In strict mode the job raises, naming every broken rule.
    """
    counts = C.rule_failure_counts(clean_build(spark, base).standardized)
    if strict:
        broken = [r["rule"] for r in counts.collect() if r["failing_rows"] > 0]
        if broken:
            raise ValueError("data-quality rules broken: " + ", ".join(broken))
    return counts


VALIDATE_RULES_SQL = f"""
WITH {CLEAN_CTES}
SELECT rule, failing_rows::BIGINT AS failing_rows FROM (
SELECT count(*) FILTER (WHERE NOT coalesce(credit_score BETWEEN 300 AND 850, false)) AS score_range,
       count(*) FILTER (WHERE NOT coalesce(credit_utilization BETWEEN 0 AND 1, false)) AS utilization_range,
       count(*) FILTER (WHERE NOT coalesce(age BETWEEN 18 AND 100, false)) AS age_range,
       count(*) FILTER (WHERE NOT coalesce(income > 0, false)) AS income_positive,
       count(*) FILTER (WHERE NOT coalesce(loan_amount > 0, false)) AS loan_positive,
       count(*) FILTER (WHERE NOT coalesce(repayment_history BETWEEN 0 AND 24, false)) AS repayment_range,
       count(*) FILTER (WHERE NOT coalesce(num_defaults >= 0, false)) AS defaults_nonnegative,
       count(*) FILTER (WHERE NOT coalesce(risk_label IN ('Low', 'Medium', 'High'), false)) AS known_tier,
       count(*) FILTER (WHERE row_id IS NULL OR customer_id IS NULL OR age IS NULL
         OR employment_status IS NULL OR income IS NULL OR loan_amount IS NULL OR loan_tenure IS NULL
         OR credit_score IS NULL OR credit_utilization IS NULL OR repayment_history IS NULL
         OR num_defaults IS NULL OR debt_to_income_ratio IS NULL OR risk_label IS NULL) AS no_nulls
FROM standardized) UNPIVOT (failing_rows FOR rule IN (score_range, utilization_range, age_range,
  income_positive, loan_positive, repayment_range, defaults_nonnegative, known_tier, no_nulls))"""


def affordability_features(spark: SparkSession, base: str) -> DataFrame:
    """Instalment, instalment-to-income and debt-to-income for every raw row."""
    raw = C.denan(read_applicants(spark, base))
    emi = X.monthly_emi()
    return raw.select(
        "row_id", emi.alias("monthly_emi"),
        X.emi_to_income(emi).alias("emi_to_income_ratio"),
        X.debt_to_income().alias("dti"),
        X.debt_to_income(clip=True).alias("dti_clipped"))


AFFORDABILITY_FEATURES_SQL = """
WITH r AS (
  SELECT row_id,
         CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
         CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount, loan_tenure
  FROM applicants),
e AS (
  SELECT row_id, income, loan_amount,
         round_even(loan_amount / NULLIF(loan_tenure, 0) * 100.0, 0) / 100.0 AS monthly_emi,
         round_even(loan_amount / NULLIF(income, 0) * 10000.0, 0) / 10000.0 AS dti
  FROM r)
SELECT row_id, monthly_emi,
       round_even(monthly_emi / NULLIF(income / 12.0, 0) * 10000.0, 0) / 10000.0 AS emi_to_income_ratio,
       dti, CASE WHEN dti IS NULL THEN NULL ELSE least(greatest(dti, 0.01), 5.0) END AS dti_clipped
FROM e"""


def clean_applicants(spark: SparkSession, base: str) -> DataFrame:
    """The validated clean table every report, test and model reads.

    Runs the full cleaning job: stores the clean table and its quarantine
    (rows with the rules they break), and exposes the clean table to SQL as
    ``credit_data``. See ``loanlens.plans.storage`` for the stored layout.
    """
    from loanlens.plans.storage import publish_clean

    return publish_clean(spark, base)


CLEAN_APPLICANTS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM clean"


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows, columns and empty cells before and after cleaning, and what each stage removed."""
    build = clean_build(spark, base)
    raw_nulls = C.missing_counts(build.raw)
    raw_row = raw_nulls.first()
    raw_cells = sum(int(raw_row[c]) for c in build.raw.columns)
    deduped = build.deduped.count()
    trimmed = build.trimmed.count()
    clean = build.clean
    clean_row = C.missing_counts(clean).first()
    clean_rows = int(clean_row["_rows"])
    rows = [
        ("raw_rows", int(raw_row["_rows"])),
        ("raw_columns", len(build.raw.columns)),
        ("raw_null_cells", raw_cells),
        ("duplicates_removed", int(raw_row["_rows"]) - deduped),
        ("outliers_removed", deduped - trimmed),
        ("invalid_rows", trimmed - clean_rows),
        ("clean_rows", clean_rows),
        ("clean_columns", len(clean.columns)),
        ("clean_null_cells", sum(int(clean_row[c]) for c in clean.columns)),
    ]
    return spark.createDataFrame(rows, "metric string, value bigint")


def _audit_sql() -> str:
    doubles = set(C.DOUBLE_COLUMNS)
    raw_nulls = " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in doubles else "") + ")"
        for c in C.RAW_COLUMNS)
    clean_nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in C.CLEAN_COLUMNS)
    return f"""WITH {CLEAN_CTES},
raw AS (SELECT count(*) AS n, {raw_nulls} AS nulls FROM applicants),
cl AS (SELECT count(*) AS n, {clean_nulls} AS nulls FROM clean)
SELECT metric, value::BIGINT AS value FROM (
  SELECT 'raw_rows' AS metric, (SELECT n FROM raw) AS value
  UNION ALL SELECT 'raw_columns', {len(C.RAW_COLUMNS)}
  UNION ALL SELECT 'raw_null_cells', (SELECT nulls FROM raw)
  UNION ALL SELECT 'duplicates_removed', (SELECT n FROM raw) - (SELECT count(*) FROM dedup)
  UNION ALL SELECT 'outliers_removed', (SELECT count(*) FROM dedup) - (SELECT count(*) FROM trimmed)
  UNION ALL SELECT 'invalid_rows', (SELECT count(*) FROM trimmed) - (SELECT n FROM cl)
  UNION ALL SELECT 'clean_rows', (SELECT n FROM cl)
  UNION ALL SELECT 'clean_columns', {len(C.CLEAN_COLUMNS)}
  UNION ALL SELECT 'clean_null_cells', (SELECT nulls FROM cl))"""


CLEANING_AUDIT_SQL = _audit_sql()


def approx_trim_bounds(spark: SparkSession, base: str, rank_error: float = 0.001) -> DataFrame:
    """Opt-in sketch bounds for the income-then-loan trim on very large tables:
    each bound is an actual value within ``rank_error * rows_in`` ranks of the
    exact percentile; the row counts are exact for the returned bounds."""
    from loanlens.operators.quantiles import approx_quantile_scalars

    accuracy = int(2.0 / rank_error)

    def sketch_bounds(df, column, lo, hi):
        q = approx_quantile_scalars(df, [column], [lo, hi], accuracy)[column]
        return C.TrimStep(column, q[lo], q[hi])

    build = clean_build(spark, base)
    _, steps = C.trim_quantiles(build.filled, bounds_fn=sketch_bounds)
    return spark.createDataFrame(trim_report(build.filled, steps), TRIM_SCHEMA)
