"""Quality of the deployed models, from the scores they logged, and the
lending decision for each scored row.

A score logged twice (same model and row) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.exprs import nan_to_null
from loanlens.functions.policy import decision_columns
from loanlens.operators import evaluate as E
from loanlens.sources.tables import read_applicants, read_scored

KEYS = ["model_name"]


def logged_scores(spark: SparkSession, base: str) -> DataFrame:
    """scored_loans with re-logged copies removed (one row per model and row)."""
    return read_scored(spark, base).dropDuplicates(["model_name", "row_id"])


SCORED_CTE = "scored AS (SELECT DISTINCT * FROM scored_loans)"


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Actual against predicted tier codes per model, all nine cells."""
    return E.confusion_counts(logged_scores(spark, base), KEYS)


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE},
grid AS (SELECT model_name, a.actual, p.predicted FROM (SELECT DISTINCT model_name FROM scored),
         (SELECT unnest([0, 1, 2]) AS actual) a, (SELECT unnest([0, 1, 2]) AS predicted) p)
SELECT g.model_name, g.actual, g.predicted, count(s.row_id)::BIGINT AS count
FROM grid g LEFT JOIN scored s
  ON s.model_name = g.model_name AND s.label = g.actual AND s.prediction = g.predicted
GROUP BY ALL"""


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of correctly predicted tiers per model."""
    return E.accuracy_pct(logged_scores(spark, base), KEYS)


ACCURACY_SQL = f"""
WITH {SCORED_CTE}
SELECT model_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE prediction = label) * 100.0 / count(*) AS accuracy_pct
FROM scored GROUP BY model_name"""


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support per tier, with macro and weighted averages."""
    return E.classification_report(logged_scores(spark, base), KEYS)


CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_CTE},
codes AS (SELECT * FROM (VALUES (0, 'low'), (1, 'medium'), (2, 'high')) t(c, class_label)),
per AS (
  SELECT s.model_name, c, class_label,
         count(*) FILTER (WHERE label = c AND prediction = c) AS tp,
         count(*) FILTER (WHERE prediction = c) AS pp,
         count(*) FILTER (WHERE label = c) AS sup
  FROM scored s, codes GROUP BY ALL),
m AS (
  SELECT model_name, c, class_label, sup,
         CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
         CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
n AS (SELECT model_name, sum(sup) AS n FROM f GROUP BY model_name)
SELECT model_name, class_label, precision, recall, f1, sup::BIGINT AS support FROM f
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(sup)::BIGINT FROM f GROUP BY model_name
UNION ALL
SELECT f.model_name, 'weighted avg', sum(precision * sup) / n, sum(recall * sup) / n, sum(f1 * sup) / n,
       n::BIGINT FROM f JOIN n USING (model_name) GROUP BY f.model_name, n"""


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """One-vs-rest ROC points per model and tier at every distinct score."""
    return E.roc_points(logged_scores(spark, base), KEYS)


_LONG_SCORES = f"""
{SCORED_CTE},
long AS (
  SELECT model_name, 'low' AS class_label, p_low AS score, label = 0 AS positive FROM scored
  UNION ALL SELECT model_name, 'medium', p_medium, label = 1 FROM scored
  UNION ALL SELECT model_name, 'high', p_high, label = 2 FROM scored),
tot AS (
  SELECT model_name, class_label, count(*) FILTER (WHERE positive) AS P,
         count(*) FILTER (WHERE NOT positive) AS N FROM long GROUP BY ALL)"""

ROC_CURVE_SQL = f"""
WITH {_LONG_SCORES},
pts AS (SELECT DISTINCT model_name, class_label, score FROM long)
SELECT p.model_name, p.class_label, p.score AS threshold,
       CASE WHEN t.P > 0 AND t.N > 0 THEN
         (SELECT count(*) FROM long l WHERE l.model_name = p.model_name AND l.class_label = p.class_label
            AND NOT l.positive AND l.score >= p.score) / t.N END AS fpr,
       CASE WHEN t.P > 0 AND t.N > 0 THEN
         (SELECT count(*) FROM long l WHERE l.model_name = p.model_name AND l.class_label = p.class_label
            AND l.positive AND l.score >= p.score) / t.P END AS tpr
FROM pts p JOIN tot t USING (model_name, class_label)
UNION ALL
SELECT model_name, class_label, NULL, CASE WHEN P > 0 AND N > 0 THEN 0.0 END,
       CASE WHEN P > 0 AND N > 0 THEN 0.0 END FROM tot"""


def auc_per_class(spark: SparkSession, base: str) -> DataFrame:
    """Area under each one-vs-rest ROC curve per model, ties counting half."""
    return E.auc_per_class(logged_scores(spark, base), KEYS)


AUC_PER_CLASS_SQL = f"""
WITH {_LONG_SCORES},
pairs AS (
  SELECT p.model_name, p.class_label,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
  FROM long p JOIN long n ON p.model_name = n.model_name AND p.class_label = n.class_label
  WHERE p.positive AND NOT n.positive GROUP BY ALL)
SELECT t.model_name, t.class_label,
       CASE WHEN t.P > 0 AND t.N > 0 THEN coalesce(w, 0) / (t.P * t.N) END AS auc
FROM tot t LEFT JOIN pairs USING (model_name, class_label)"""


def auc_macro_ovr(spark: SparkSession, base: str) -> DataFrame:
    """Macro-averaged one-vs-rest AUC per model."""
    return E.auc_macro(auc_per_class(spark, base), KEYS)


AUC_MACRO_OVR_SQL = f"""
WITH per AS ({AUC_PER_CLASS_SQL.replace('WITH ', 'WITH ', 1)})
SELECT model_name, CASE WHEN count(auc) = 3 THEN avg(auc) END AS auc_macro FROM per GROUP BY model_name"""


def logged_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """The deployed models side by side; ``best`` marks the highest macro AUC."""
    scored = logged_scores(spark, base)
    acc = E.accuracy_pct(scored, KEYS)
    rep = (E.classification_report(scored, KEYS)
           .groupBy(*KEYS).agg(F.max(F.when(F.col("class_label") == "macro avg", F.col("f1"))).alias("macro_f1"),
                               F.max(F.when(F.col("class_label") == "weighted avg", F.col("f1"))).alias("weighted_f1")))
    auc = E.auc_macro(E.auc_per_class(scored, KEYS), KEYS)
    joined = acc.join(rep, KEYS).join(auc, KEYS)
    # rank the handful of model rows: highest AUC first, ties to the smaller name
    order = Window.orderBy(F.desc_nulls_last("auc_macro"), F.asc("model_name"))
    return joined.select("model_name", "rows", "accuracy_pct", "macro_f1", "weighted_f1", "auc_macro",
                         (F.row_number().over(order) == 1).alias("best"))


def loan_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Approve, conditional or decline for each scored row, with the approval
    conditions it fails."""
    scored = logged_scores(spark, base).select("row_id", "model_name", "p_high")
    app = read_applicants(spark, base).select(
        "row_id", nan_to_null("credit_score").alias("credit_score"),
        nan_to_null("credit_utilization").alias("credit_utilization"), "num_defaults",
        nan_to_null("debt_to_income_ratio").alias("debt_to_income_ratio"))
    joined = scored.join(app, "row_id", "left")
    decision, failed = decision_columns("credit_score", "credit_utilization", "num_defaults",
                                        "debt_to_income_ratio", "p_high")
    return joined.select("row_id", "model_name", decision.alias("decision"), failed.alias("failed"))


LOAN_DECISIONS_SQL = f"""
WITH {SCORED_CTE},
j AS (
  SELECT s.row_id, s.model_name,
         coalesce(a.credit_score >= 700 AND NOT isnan(a.credit_score), false) AS ok_score,
         coalesce(s.p_high < 0.15 AND NOT isnan(s.p_high), false) AS ok_p,
         coalesce(a.num_defaults = 0, false) AS ok_def,
         coalesce(a.credit_utilization < 0.4 AND NOT isnan(a.credit_utilization), false) AS ok_util,
         coalesce(a.debt_to_income_ratio < 1 AND NOT isnan(a.debt_to_income_ratio), false) AS ok_dti,
         coalesce(a.credit_score >= 580 AND NOT isnan(a.credit_score), false)
           AND coalesce(s.p_high < 0.5 AND NOT isnan(s.p_high), false)
           AND coalesce(a.debt_to_income_ratio < 2 AND NOT isnan(a.debt_to_income_ratio), false) AS ok_cond
  FROM scored s LEFT JOIN applicants a USING (row_id))
SELECT row_id, model_name,
       CASE WHEN ok_score AND ok_p AND ok_def AND ok_util AND ok_dti THEN 'APPROVED'
            WHEN ok_cond THEN 'CONDITIONAL' ELSE 'DECLINED' END AS decision,
       list_filter(['score', 'p_high', 'defaults', 'utilization', 'dti'],
                   lambda x, i: NOT [ok_score, ok_p, ok_def, ok_util, ok_dti][i]) AS failed
FROM j"""
