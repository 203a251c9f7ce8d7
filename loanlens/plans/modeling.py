"""The risk-tier model and customer segments.

Feature table, stratified split and folds, SMOTE balancing, the boosted tier
model (fitted once, saved with its feature order and status encoding, then
loaded by every scorer), its importances and evaluation, a comparison of three
learners, cross-validation, and the k-means fits behind the customer segments.
"""

from __future__ import annotations

import math
import posixpath
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import bands as B
from loanlens.functions.policy import decision_columns, flags_array
from loanlens.operators import evaluate as E
from loanlens.operators.clustering import Clustering, kmeans
from loanlens.operators.models import (BoostedTierModel, assemble, complete, fit_boosted, fit_boosted_groups,
                                       fit_forest, fit_logistic, score_multiclass)
from loanlens.operators.ranks import prefix_sums
from loanlens.operators.resample import smote
from loanlens.operators.sampling import take_per_group
from loanlens.plans.applications import (features_from_form, latest_applications, status_encoding,
                                         with_status_code)
from loanlens.plans.common import clean_table, with_clean
from loanlens.plans.profiling import RISK6, zscore_columns
from loanlens.session import checkpointed, work_path
from loanlens.sources import store
from loanlens.sources.tables import table_path

FEATURES = ["age", "income", "loan_amount", "loan_tenure", "credit_score", "credit_utilization",
            "repayment_history", "num_defaults", "debt_to_income_ratio", "monthly_emi",
            "emi_to_income_ratio", "employment_encoded"]
INT_FEATURES = ["age", "loan_tenure", "credit_score", "repayment_history", "num_defaults", "employment_encoded"]
TEST_FRACTION = 0.2
FOLDS = 5
SEED = 42
# Offline boosted-tree settings.
BOOST = {"rounds": 200, "rate": 0.05, "depth": 5}

_LOCK = threading.RLock()
_MODELS: dict = {}


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Twelve features and the tier code as label, status encoded by code-point order."""
    clean = clean_table(spark, base)
    vocab = status_encoding(clean)
    coded = with_status_code(clean, vocab)
    return coded.select("row_id", *FEATURES, F.col("risk_score_numeric").alias("label"))


FEATURE_TABLE_SQL = with_clean("""
, vocab AS (SELECT employment_status AS s, (row_number() OVER (ORDER BY employment_status) - 1)::INTEGER AS code
            FROM (SELECT DISTINCT employment_status FROM clean))
SELECT row_id, age, income, loan_amount, loan_tenure, credit_score, credit_utilization, repayment_history,
       num_defaults, debt_to_income_ratio, monthly_emi, emi_to_income_ratio, v.code AS employment_encoded,
       risk_score_numeric AS label
FROM clean LEFT JOIN vocab v ON clean.employment_status = v.s""")


def split_table(ft: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """(row_id, label, split): exactly floor(f * n_c + 0.5) test rows per class,
    the ones with the smallest row-id hashes."""
    sizes = {r[0]: r[1] for r in ft.groupBy("label").count().collect()}
    quota = {(c,): int(math.floor(test_fraction * n + 0.5)) for c, n in sizes.items()}
    test = take_per_group(ft.select("row_id", "label"), ["label"], quota, seed=seed).select(
        "row_id", F.lit("test").alias("split"))
    return (ft.select("row_id", "label").join(test, "row_id", "left")
            .select("row_id", "label", F.coalesce("split", F.lit("train")).alias("split")))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """80/20 split that keeps each tier's share in both parts."""
    return split_table(feature_table(spark, base))


def fold_table(ft: DataFrame, k: int = FOLDS) -> DataFrame:
    """Unshuffled stratified folds: each class in row_id order, cut into k runs."""
    ranked = prefix_sums(ft.select("row_id", "label", F.lit(1).alias("one")), "row_id", ["one"], ["label"])
    sizes = ranked.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    j = ranked.join(F.broadcast(sizes), "label")
    q, rem, r = F.floor(F.col("n") / k), F.col("n") % k, F.col("one_below")
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / q))
    return j.select("row_id", "label", fold.cast("int").alias("fold"))


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five unshuffled stratified folds over the clean table."""
    return fold_table(feature_table(spark, base))


STRATIFIED_FOLDS_SQL = with_clean("""
, r AS (SELECT row_id, risk_score_numeric AS label,
               row_number() OVER (PARTITION BY risk_score_numeric ORDER BY row_id) - 1 AS rk,
               count(*) OVER (PARTITION BY risk_score_numeric) AS n FROM clean)
SELECT row_id, label,
       CASE WHEN rk < (n % 5) * (n // 5 + 1) THEN rk // (n // 5 + 1)
            ELSE (n % 5) + (rk - (n % 5) * (n // 5 + 1)) // (n // 5) END::INTEGER AS fold
FROM r""")


def training_rows(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    ft = feature_table(spark, base)
    split = split_table(ft)
    train = ft.join(split.filter(F.col("split") == "train").select("row_id"), "row_id")
    test = ft.join(split.filter(F.col("split") == "test").select("row_id"), "row_id")
    return train, test


_BALANCED: dict = {}


def balanced_training(spark: SparkSession, base: str) -> DataFrame:
    """SMOTE-balanced training rows, built once per session and input and
    checkpointed to the shared folder (the fits read it hundreds of times)."""
    key = (spark.sparkContext.applicationId, _model_root(spark, base))
    with _LOCK:
        if key not in _BALANCED:
            train, _ = training_rows(spark, base)
            train = checkpointed(train.filter(complete(FEATURES)))
            _BALANCED[key] = checkpointed(smote(train, FEATURES, INT_FEATURES, seed=SEED))
        return _BALANCED[key]


def smote_balance(spark: SparkSession, base: str) -> DataFrame:
    """Training rows plus SMOTE rows until every tier matches the largest."""
    out = balanced_training(spark, base)
    return out.select("source_row_id", "synthetic", "label", *FEATURES)


# ------------------------------------------------------------------ the model

def _model_root(spark: SparkSession, base: str) -> str:
    return work_path(spark, "boosted_risk_model", store.input_fingerprint(spark, table_path(base, "applicants")))


def risk_model(spark: SparkSession, base: str) -> BoostedTierModel:
    """The saved boosted tier model; fitted (on SMOTE-balanced training rows) and
    saved only when no committed model exists for this input."""
    key = (spark.sparkContext.applicationId, _model_root(spark, base))
    with _LOCK:
        if key in _MODELS:
            return _MODELS[key]
        root = key[1]
        version = store.latest_committed(spark, root, marker=posixpath.join("meta", "_SUCCESS"))
        if version is None:
            balanced = balanced_training(spark, base)
            vocab = status_encoding(clean_table(spark, base))
            model = fit_boosted(balanced, FEATURES, vocab, seed=SEED, **BOOST)
            version = store.new_version(root)
            model.save(spark, version)
        model = BoostedTierModel.load(spark, version)
        _MODELS[key] = model
        return model


def train_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit (or load) the boosted tier model and score the held-out test rows."""
    model = risk_model(spark, base)
    _, test = training_rows(spark, base)
    return model.transform(test).select("row_id", "label", "prediction", *E.PROB_COLUMNS)


def predict_risk(spark: SparkSession, base: str) -> DataFrame:
    """The saved model applied to every clean row."""
    model = risk_model(spark, base)
    return model.transform(feature_table(spark, base)).select(
        "row_id", "prediction", "predicted_tier", *E.PROB_COLUMNS)


def feature_importance(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The five most important features of the boosted model (normalized gain)."""
    imp = risk_model(spark, base).importances()
    ranked = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def evaluation_rows(scored: DataFrame) -> dict:
    """Every metric of one model's scored rows by name; a row without a prediction counts as a wrong one."""
    keyed = scored.withColumn("_m", F.lit("m"))
    rep = {r["class_label"]: r for r in E.classification_report(keyed, ["_m"]).collect()}
    acc = E.accuracy_pct(keyed, ["_m"]).first()
    auc = E.auc_macro(E.auc_per_class(keyed.filter(F.col("prediction").isNotNull()), ["_m"]), ["_m"]).first()
    auc = auc and auc["auc_macro"]
    out = {"accuracy_pct": acc["accuracy_pct"], "macro_f1": rep["macro avg"]["f1"],
           "weighted_f1": rep["weighted avg"]["f1"], "auc_macro": auc}
    for name in E.CLASS_NAMES:
        out[f"precision_{name}"] = rep[name]["precision"]
        out[f"recall_{name}"] = rep[name]["recall"]
        out[f"support_{name}"] = float(rep[name]["support"])
    return out


def compare_classifiers(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression, random forest and boosted trees, fitted on the
    balanced training rows and compared on the same test rows."""
    balanced = balanced_training(spark, base)
    _, test = training_rows(spark, base)
    test = test.persist()    # rows with a null feature stay: they have no prediction, which counts as a wrong one
    zs = [f"z_{c}" for c in FEATURES]
    z_train = zscore_columns(balanced, FEATURES)
    z_test = zscore_columns(test, FEATURES, fit=balanced)
    results = {}

    def logistic():
        m = fit_logistic(z_train, zs)
        return "logistic", score_multiclass(m, z_test, zs)

    def forest():
        m = fit_forest(balanced, FEATURES, seed=SEED)
        return "forest", score_multiclass(m, test, FEATURES)

    def boosted():
        return "boosted", risk_model(spark, base).transform(test)

    with ThreadPoolExecutor(max_workers=3) as pool:
        for name, scored in pool.map(lambda f: f(), (logistic, forest, boosted)):
            results[name] = evaluation_rows(scored)
    test.unpersist()
    rows = [(m, k, None if v is None else float(v)) for m, vals in results.items() for k, v in vals.items()]
    return spark.createDataFrame(rows, "model_name string, metric string, value double")


_CV: dict = {}


def _cv(spark: SparkSession, base: str, k: int = FOLDS) -> list[float]:
    """Fold AUCs of the boosted model, computed once per session and input."""
    key = (spark.sparkContext.applicationId, _model_root(spark, base), k)
    if key not in _CV:
        _CV[key] = _cv_fit(spark, base, k)
    return _CV[key]


def _cv_fit(spark: SparkSession, base: str, k: int) -> list[float]:
    ft = feature_table(spark, base)
    folds = fold_table(ft, k)          # folds over every clean row; rows with a null feature sit out the fits
    data = checkpointed(ft.filter(complete(FEATURES)).join(folds.select("row_id", "fold"), "row_id"))
    vocab = status_encoding(clean_table(spark, base))
    # Each row trains the models of all folds but its own.
    others = data.withColumn("out", F.explode(F.array_except(F.sequence(F.lit(0), F.lit(k - 1)), F.array("fold"))))
    models = fit_boosted_groups(others, FEATURES, vocab, "out", seed=SEED, **BOOST)

    def one(f):
        scored = models[f].transform(data.filter(F.col("fold") == f)).withColumn("_m", F.lit("m"))
        return E.auc_macro(E.auc_per_class(scored, ["_m"]), ["_m"]).first()["auc_macro"]

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(one, range(k)))


def cross_validate_auc(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold macro one-vs-rest AUC of the boosted model, no balancing."""
    aucs = _cv(spark, base)
    mean = sum(aucs) / len(aucs)
    sd = math.sqrt(sum((a - mean) ** 2 for a in aucs) / len(aucs))
    rows = [(str(i), float(a)) for i, a in enumerate(aucs)] + [("mean", mean), ("sd", sd)]
    return spark.createDataFrame(rows, "fold string, auc double")


def model_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Split sizes, balanced size, hold-out and cross-validated AUC, accuracy,
    per-class precision and recall, weighted F1."""
    train, test = training_rows(spark, base)
    scored = risk_model(spark, base).transform(test)
    ev = evaluation_rows(scored)
    aucs = _cv(spark, base)
    mean = sum(aucs) / len(aucs)
    rows = [("train_rows", float(train.count())), ("test_rows", float(test.count())),
            ("train_rows_balanced", float(balanced_training(spark, base).count())),
            ("auc_macro", ev["auc_macro"]), ("cv_auc_mean", mean),
            ("cv_auc_sd", math.sqrt(sum((a - mean) ** 2 for a in aucs) / len(aucs))),
            ("accuracy_pct", ev["accuracy_pct"])]
    rows += [(f"precision_{n}", ev[f"precision_{n}"]) for n in E.CLASS_NAMES]
    rows += [(f"recall_{n}", ev[f"recall_{n}"]) for n in E.CLASS_NAMES]
    rows.append(("weighted_f1", ev["weighted_f1"]))
    return spark.createDataFrame([(m, None if v is None else float(v)) for m, v in rows],
                                 "metric string, value double")


# ------------------------------------------------------------------ assessment

def assess(model: BoostedTierModel, apps: DataFrame) -> DataFrame:
    """Score latest applications and attach bands, decision and flag count.

    Rows whose features cannot all be formed keep null probabilities, tier and
    decision. Narrow steps only: no shuffle beyond what ``apps`` carries.
    """
    feats = features_from_form(apps, model.vocabulary)
    scored = model.transform(feats)
    decision, _ = decision_columns("credit_score", "credit_utilization", "num_defaults",
                                   "debt_to_income_ratio", "p_high")
    return scored.select(
        "application_id", "customer_id", "predicted_tier", *E.PROB_COLUMNS,
        B.score_label().alias("score_label"), B.letter_grade().alias("letter_grade"),
        F.when(F.col("p_high").isNotNull(), decision).alias("decision"),
        F.size(flags_array()).alias("flag_count"), "received_at")


ASSESSMENT_COLUMNS = ["application_id", "customer_id", "predicted_tier", "p_low", "p_medium", "p_high",
                      "score_label", "letter_grade", "decision", "flag_count"]


def assess_applications(spark: SparkSession, base: str) -> DataFrame:
    """Assess every application's latest version with the saved model and
    store the assessments as a table."""
    model = risk_model(spark, base)
    out = assess(model, latest_applications(spark, base)).select(*ASSESSMENT_COLUMNS)
    root = work_path(spark, "assessments", store.input_fingerprint(spark, table_path(base, "applications")))
    path = store.write_parquet(out, store.new_version(root))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ segments

def _z_vectors(spark: SparkSession, base: str) -> DataFrame:
    z = zscore_columns(clean_table(spark, base), RISK6)
    return assemble(z.select("row_id", *[f"z_{c}" for c in RISK6]), [f"z_{c}" for c in RISK6], "zv")


def _kmeans(data: DataFrame, k: int, seed: int) -> Clustering:
    """K-means run until its centres rest, however many steps that takes."""
    return kmeans(data, [(k, seed)])[0]


def _kmeans_best(data: DataFrame, k: int, starts: int = 10, seed: int = SEED) -> Clustering:
    return min(kmeans(data, [(k, seed + s) for s in range(starts)]), key=lambda c: c.inertia)


def kmeans_elbow(spark: SparkSession, base: str, ks=range(2, 9), starts: int = 10) -> DataFrame:
    """Within-cluster sum of squares for k = 2..8, best of ten starts each.

    Every step of all k and starts is one pass over the rows."""
    data = checkpointed(_z_vectors(spark, base))
    jobs = [(k, SEED + s) for k in ks for s in range(starts)]
    costs = [(k, c.inertia) for (k, _), c in zip(jobs, kmeans(data, jobs))]
    rows = [(k, float(min(c for kk, c in costs if kk == k))) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double")


def find_segments(spark: SparkSession, base: str, k: int) -> DataFrame:
    """(row_id, cluster): best-of-ten k-means, clusters numbered by ascending
    centroid z_credit_score. Fewer distinct rows than ``k`` give fewer clusters."""
    data = checkpointed(_z_vectors(spark, base))
    if data.isEmpty():
        return spark.createDataFrame([], "row_id long, cluster int")
    model = _kmeans_best(data, k)
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (float(centres[i][0]), i))
    renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return model.transform(data).select("row_id", F.element_at(renumber, F.col("prediction")).cast("int").alias("cluster"))
