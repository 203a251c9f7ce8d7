"""Shared inputs of the query jobs: the clean table, built once per session and
input folder, and the DuckDB statement of the same table used to test it."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.cleaning import CleanBuild, clean_pipeline
from loanlens.session import work_path
from loanlens.sources import store
from loanlens.sources.tables import read_applicants, table_path

_LOCK = threading.Lock()
_BUILDS: dict = {}


def _memo_key(spark: SparkSession, base: str) -> tuple:
    """Changes whenever the applicants' files do."""
    return spark.sparkContext.applicationId, store.input_fingerprint(spark, table_path(base, "applicants"))


def clean_build(spark: SparkSession, base: str) -> CleanBuild:
    """The cleaning run over the present ``<base>/applicants.parquet``, done once per session and input.

    The de-duplicated and the clean table are written as Parquet in the shared
    folder. A lost executor costs a re-read, and later plans scan only the
    columns they use.
    """
    def written(df: DataFrame) -> DataFrame:
        path = store.write_parquet(df, store.new_version(work_path(spark, "cleaning", key[1])))
        return spark.read.schema(df.schema).parquet(path)

    key = _memo_key(spark, base)
    with _LOCK:
        if key not in _BUILDS:
            _BUILDS[key] = clean_pipeline(read_applicants(spark, base), materialize=written)
        return _BUILDS[key]


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    return clean_build(spark, base).clean


def forget(spark: SparkSession | None = None) -> None:
    """Drop cached builds (all, or those of one session)."""
    with _LOCK:
        for key in list(_BUILDS):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                _BUILDS.pop(key)


# DuckDB text tidy: strip surrounding white space, then capitalize the first
# letter of each run of letters and lower the rest of the run.
def duck_tidy(expr: str) -> str:
    return ("array_to_string(list_transform(regexp_extract_all(regexp_replace(" + expr +
            r", '^\s+|\s+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') "
            "THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')")


# The clean table in DuckDB SQL, as common table expressions ending in `clean`
# (and `quarantine` for rows that break a rule).
CLEAN_CTES = f"""
dedup AS (
  SELECT * FROM applicants
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
),
denan AS (
  SELECT row_id, customer_id, age, employment_status,
         CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
         CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
         loan_tenure,
         CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END AS credit_score,
         CASE WHEN isnan(credit_utilization) THEN NULL ELSE credit_utilization END AS credit_utilization,
         CASE WHEN isnan(repayment_history) THEN NULL ELSE repayment_history END AS repayment_history,
         num_defaults,
         CASE WHEN isnan(debt_to_income_ratio) THEN NULL ELSE debt_to_income_ratio END AS debt_to_income_ratio,
         risk_label
  FROM dedup
),
medians AS (
  SELECT quantile_cont(income, 0.5) AS m_income, quantile_cont(credit_score, 0.5) AS m_score,
         quantile_cont(credit_utilization, 0.5) AS m_util,
         quantile_cont(repayment_history, 0.5) AS m_repay
  FROM denan
),
filled AS (
  SELECT row_id, customer_id, age, employment_status,
         coalesce(income, m_income) AS income, loan_amount, loan_tenure,
         CAST(trunc(coalesce(credit_score, m_score)) AS INTEGER) AS credit_score,
         coalesce(credit_utilization, m_util) AS credit_utilization,
         CAST(trunc(coalesce(repayment_history, m_repay)) AS INTEGER) AS repayment_history,
         num_defaults, debt_to_income_ratio, risk_label
  FROM denan, medians
),
income_bounds AS (
  SELECT quantile_cont(income, 0.01) AS lo, quantile_cont(income, 0.99) AS hi, count(*) AS rows_in
  FROM filled
),
income_kept AS (
  SELECT filled.* FROM filled, income_bounds WHERE income BETWEEN lo AND hi
),
loan_bounds AS (
  SELECT quantile_cont(loan_amount, 0.01) AS lo, quantile_cont(loan_amount, 0.99) AS hi, count(*) AS rows_in
  FROM income_kept
),
trimmed AS (
  SELECT income_kept.* FROM income_kept, loan_bounds WHERE loan_amount BETWEEN lo AND hi
),
standardized AS (
  SELECT * REPLACE ({duck_tidy('employment_status')} AS employment_status,
                    {duck_tidy('risk_label')} AS risk_label)
  FROM trimmed
),
checked AS (
  SELECT *,
    coalesce(credit_score BETWEEN 300 AND 850, false)
    AND coalesce(credit_utilization BETWEEN 0 AND 1, false)
    AND coalesce(age BETWEEN 18 AND 100, false)
    AND coalesce(income > 0, false)
    AND coalesce(loan_amount > 0, false)
    AND coalesce(repayment_history BETWEEN 0 AND 24, false)
    AND coalesce(num_defaults >= 0, false)
    AND coalesce(risk_label IN ('Low', 'Medium', 'High'), false)
    AND (row_id IS NOT NULL AND customer_id IS NOT NULL AND age IS NOT NULL
         AND employment_status IS NOT NULL AND income IS NOT NULL AND loan_amount IS NOT NULL
         AND loan_tenure IS NOT NULL AND credit_score IS NOT NULL AND credit_utilization IS NOT NULL
         AND repayment_history IS NOT NULL AND num_defaults IS NOT NULL
         AND debt_to_income_ratio IS NOT NULL AND risk_label IS NOT NULL) AS valid
  FROM standardized
),
emi AS (
  SELECT * EXCLUDE (valid),
         round_even(loan_amount / NULLIF(loan_tenure, 0) * 100.0, 0) / 100.0 AS monthly_emi
  FROM checked WHERE valid
),
clean AS (
  SELECT row_id, customer_id, age, employment_status, income, loan_amount, loan_tenure,
         credit_score, credit_utilization, repayment_history, num_defaults,
         debt_to_income_ratio, risk_label, monthly_emi,
         round_even(monthly_emi / NULLIF(income / 12.0, 0) * 10000.0, 0) / 10000.0 AS emi_to_income_ratio,
         CAST(CASE risk_label WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER)
           AS risk_score_numeric
  FROM emi
)"""


def with_clean(select_sql: str) -> str:
    """A DuckDB statement over the clean table named ``clean``."""
    return f"WITH {CLEAN_CTES}\n{select_sql}"
