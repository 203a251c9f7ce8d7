"""Classifiers for the three risk tiers.

The boosted tier model has trees for each tier against the others. Their
probabilities are normalised to sum to one; the prediction is the largest
(ties to the lower code). The other learners are MLlib's.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.exprs import tier_name
from loanlens.operators.boosting import Scorer, Trees, boosted_trees
from loanlens.session import checkpointed

CLASSES = (0, 1, 2)
ROWS_PER_PARTITION = 250_000
PROBS = ("p_low", "p_medium", "p_high")
PARTS = ("features", "thresholds", "gains", "values")
TREES = "class int, round int, features array<int>, thresholds array<double>, gains array<double>, values array<double>"


def assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def complete(features):
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def normalised_prediction(df: DataFrame, raw_cols, features) -> DataFrame:
    """Normalise per-class scores to probabilities; pick the largest (ties low).
    Rows with a null feature get null outputs."""
    total = sum(F.col(c) for c in raw_cols)
    ok = complete(features)
    probs = {p: F.when(ok, F.col(c) / total) for p, c in zip(PROBS, raw_cols)}
    df = df.withColumns(probs)
    best = (F.when((F.col("p_low") >= F.col("p_medium")) & (F.col("p_low") >= F.col("p_high")), 0)
            .when(F.col("p_medium") >= F.col("p_high"), 1).otherwise(2))
    pred = F.when(ok, best).cast("int")
    return df.withColumns({"prediction": pred, "predicted_tier": tier_name(pred)})


@dataclass
class BoostedTierModel:
    """One-vs-rest boosted trees with the feature order and status encoding they were fitted with."""
    features: list
    vocabulary: list
    models: dict[int, Trees] = field(default_factory=dict)
    params: dict = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        trees, width = [self.models[c] for c in CLASSES], len(self.features)

        def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
            scorer = Scorer(trees, width)
            for columns in batches:
                margins = scorer.margins([c.to_numpy(float) for c in columns])
                yield pd.DataFrame(dict(zip(PROBS, 1 / (1 + np.exp(-2 * margins)))))

        score = F.pandas_udf(run, ", ".join(f"{p} double" for p in PROBS))
        data = df.withColumn("_raw", score(*[F.col(f).cast("double") for f in self.features]))
        return normalised_prediction(data, [f"_raw.{p}" for p in PROBS], self.features).drop("_raw")

    def split_points(self) -> dict[str, list[float]]:
        """The values at which any tree splits each feature; a value equal to one goes left."""
        points: dict[str, set[float]] = {}
        for m in self.models.values():
            for index, value in zip(m.features.ravel().tolist(), m.thresholds.ravel().tolist()):
                if math.isfinite(value):
                    points.setdefault(self.features[index], set()).add(value)
        return {f: sorted(values) for f, values in points.items()}

    def importances(self) -> dict:
        """Mean of the three models' normalised split-gain importances, renormalised."""
        gains = [np.bincount(m.features.ravel(), m.gains.ravel(), len(self.features)) for m in self.models.values()]
        total = sum(g / g.sum() for g in gains if g.sum() > 0)
        return dict(zip(self.features, (total / np.sum(total)).tolist() if np.sum(total) > 0 else [0.0] * len(self.features)))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(c, i, *(getattr(m, a)[i].tolist() for a in PARTS)) for c, m in self.models.items() for i in range(len(m.values))]
        spark.createDataFrame(rows, TREES).coalesce(1).write.mode("errorifexists").parquet(posixpath.join(path, "trees"))
        meta = json.dumps({"features": self.features, "vocabulary": self.vocabulary, "params": self.params})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").json(
            posixpath.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTierModel":
        meta = json.loads(spark.read.json(posixpath.join(path, "meta")).first()["meta"])
        rows = sorted(spark.read.parquet(posixpath.join(path, "trees")).collect(), key=lambda r: (r["class"], r["round"]))
        models = {c: Trees(*(np.array([r[a] for r in rows if r["class"] == c]) for a in PARTS)) for c in CLASSES}
        return cls(meta["features"], meta["vocabulary"], models, meta.get("params", {}))


def ready_for_fits(data: DataFrame) -> DataFrame:
    """``data`` with about 250,000 rows per partition, for several fits of many rounds.

    Each round's tasks carry the history of the rows, so that is cut.
    """
    return checkpointed(data.repartition(max(1, math.ceil(data.count() / ROWS_PER_PARTITION))))


def fit_boosted_groups(train: DataFrame, features, vocabulary, group: str | None, rounds: int = 200, rate: float = 0.05,
                       depth: int = 5, seed: int = 42) -> dict[int, BoostedTierModel]:
    """A model for the rows of each value of the integer column ``group``, all fitted together."""
    found = boosted_trees(train.filter(complete(features)), list(features), len(CLASSES), rounds, rate, depth, seed, group=group)
    params = {"rounds": rounds, "rate": rate, "depth": depth}
    return {g: BoostedTierModel(list(features), list(vocabulary), dict(zip(CLASSES, trees)), params) for g, trees in found.items()}


def fit_boosted(train: DataFrame, features, vocabulary, rounds: int = 200, rate: float = 0.05,
                depth: int = 5, seed: int = 42) -> BoostedTierModel:
    return fit_boosted_groups(train, features, vocabulary, None, rounds, rate, depth, seed)[0]


def fit_logistic(train: DataFrame, features, max_iter: int = 1000):
    """Multinomial logistic regression with L2 strength 1 (regParam = 1 / n) on
    features already standardized with training-row statistics."""
    data = ready_for_fits(assemble(train.filter(complete(features)), features, "_fv").select("_fv", "label"))
    n = data.count()
    est = LogisticRegression(featuresCol="_fv", labelCol="label", family="multinomial", maxIter=max_iter,
                             regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False)
    return est.fit(data.withColumn("label", F.col("label").cast("double")))


def fit_forest(train: DataFrame, features, trees: int = 100, depth: int = 12, seed: int = 42):
    data = ready_for_fits(assemble(train.filter(complete(features)), features, "_fv").select("_fv", "label"))
    est = RandomForestClassifier(featuresCol="_fv", labelCol="label", numTrees=trees,
                                 featureSubsetStrategy="sqrt", maxDepth=depth, seed=seed)
    return est.fit(data.withColumn("label", F.col("label").cast("double")))


def score_multiclass(model, df: DataFrame, features) -> DataFrame:
    """Probabilities and prediction from a native three-class MLlib model."""
    data = assemble(df, features, "_fv")
    m = model.copy().setFeaturesCol("_fv").setProbabilityCol("_prob").setPredictionCol(
        "_pred").setRawPredictionCol("_rp")
    out = m.transform(data).withColumn("_pa", vector_to_array("_prob"))
    raw = []
    for c in CLASSES:
        out = out.withColumn(f"_raw{c}", F.col("_pa")[c])
        raw.append(f"_raw{c}")
    return normalised_prediction(out, raw, features).drop("_fv", "_prob", "_pred", "_rp", "_pa", *raw)
