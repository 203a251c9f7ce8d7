"""Sample documents so that sources, languages and topics get their target shares of tokens.

Token counts are summed by source, language and topic. Iterative proportional
fitting rakes these sums to the three sets of target shares in turn until all
hold. Each cell's fitted weight gives its documents' sampling rate: how often
each is drawn on average. Rare values may need more tokens than they have, so
rates can exceed 1 and documents can be drawn more than once.

Sources may be many (say, every web host), so they stay a table: each round is
one aggregation over it, which returns a sum per pair of language and topic.
Only those pairs, a few dozen to a few thousand, reach Spark's driver.
"""

from __future__ import annotations

import warnings
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored, whole_row


class Mix(NamedTuple):
    """``rates``: source, lang, topic, rate."""
    rates: DataFrame
    error: float
    rounds: int


def tempered(sums: np.ndarray, temper: float) -> np.ndarray:
    """Shares of the total, drawn together by an exponent below 1."""
    powers = np.power(sums, temper)
    return powers / powers.sum()


def gap(have: np.ndarray, want: np.ndarray) -> float:
    """The largest relative distance from a wanted share."""
    return float(np.max(np.abs(have - want)[want > 0] / want[want > 0], initial=0))


def settled(errors: list[float], tolerance: float) -> bool:
    """Whether the last error is small enough, or has fallen by less than 1 % in ten rounds and will stay."""
    return errors[-1] <= tolerance or len(errors) > 10 and errors[-1] > 0.99 * errors[-11]


def raked(sums: np.ndarray, row_share: np.ndarray, column_share: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Factors by row and by column that give ``sums`` these shares; the rows' hold if the two contradict each other."""
    scaled = lambda want, have: np.divide(want, have, out=np.zeros_like(want), where=have > 0)
    columns, errors = (column_share > 0).astype(float), []
    while True:
        by_row = scaled(row_share, sums @ columns)
        have = by_row @ sums * columns
        errors.append(gap(have, column_share))
        if settled(errors, tolerance):
            return by_row, columns
        columns = columns * scaled(column_share, have)


def fit(rows: DataFrame, keep: float = 0.5, temper: float = 0.7, lang_targets: dict | None = None,
        topic_targets: dict | None = None, tolerance: float = 1e-3) -> Mix:
    """Rake ``rows`` (source, lang, topic, tokens) and scale the weights to keep the share ``keep`` of all tokens.

    Targets are each value's share of tokens to the power ``temper``, which
    raises rare values; ``lang_targets`` and ``topic_targets`` may give shares
    instead (values not named get none). A null is a value like any other.
    Rates are not bounded, so the sample has both its size and its shares.
    ``error`` is the largest relative gap between these rates and a target.

    Targets can contradict each other, say if each source has one language. Then
    those derived from the data give way, sources first, and a warning tells the
    error. Given targets that contradict each other raise a ValueError.
    """
    cells = stored(rows.groupBy("source", "lang", "topic").agg(F.sum("tokens").cast("double").alias("tokens"))
                   .where("tokens > 0"), "mixing-cells")
    pairs = [tuple(r) for r in cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect()]
    if not pairs:
        return Mix(cells.select("source", "lang", "topic", F.lit(0.0).alias("rate")), 0.0, 0)
    langs, topics = (sorted({p[i] for p in pairs}, key=lambda v: (v is not None, v)) for i in (0, 1))
    at = {(l, t): (langs.index(l), topics.index(t)) for l, t, _ in pairs}
    sums = np.zeros((len(langs), len(topics)))
    for l, t, tokens in pairs:
        sums[at[l, t]] = tokens

    def targets(values, own, totals):
        if own is None:
            return tempered(totals, temper)
        given = np.array([float(own.get(v, 0)) for v in values])
        return given / given.sum()

    lang_share = targets(langs, lang_targets, sums.sum(1))
    topic_share = targets(topics, topic_targets, sums.sum(0))
    # Languages and topics must agree with each other before sources join them.
    if lang_targets is None and topic_targets is not None:
        by_topic, by_lang = raked(sums.T, topic_share, lang_share, tolerance / 10)
    else:
        by_lang, by_topic = raked(sums, lang_share, topic_share, tolerance / 10)
    agreed = sums * by_lang[:, None] * by_topic
    missed = max(gap(agreed.sum(1), lang_share), gap(agreed.sum(0), topic_share))
    if missed > tolerance and lang_targets is not None and topic_targets is not None:
        raise ValueError(f"no mix has these shares of languages and topics; the nearest misses one by {missed:.1%}")
    lang_share, topic_share = agreed.sum(1), agreed.sum(0)

    spark = rows.sparkSession
    by_source = cells.groupBy("source").agg(F.sum("tokens").alias("source_tokens"), F.collect_list(
        F.struct("lang", "topic", "tokens")).alias("cells"))
    power = F.pow("source_tokens", F.lit(temper))
    total_power = by_source.agg(F.sum(power)).first()[0]
    sources = stored(by_source.withColumn("share", power / F.lit(total_power)), "mixing-sources")
    flat = sources.select("source", "share", F.inline("cells"))
    pair_schema = cells.select(F.col("lang").alias("of_lang"), F.col("topic").alias("of_topic"),
                               F.lit(1.0).alias("factor")).schema

    factor = np.outer(lang_share > 0, topic_share > 0).astype(float)
    errors = []

    def weighted():
        """Cells with their weight: each source scaled to its share under the present factors."""
        factors = spark.createDataFrame([(l, t, float(factor[place])) for (l, t), place in at.items()], pair_schema)
        given = flat.join(F.broadcast(factors), F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("topic").eqNullSafe(F.col("of_topic")))
        scale = given.groupBy(F.col("source").alias("of_source")).agg(
            F.coalesce(F.try_divide(F.first("share"), F.sum(F.col("tokens") * F.col("factor"))), F.lit(0.0)).alias("scale"))
        return given.join(scale, F.col("source").eqNullSafe(F.col("of_source"))).select(
            "source", "share", "lang", "topic", "tokens", (F.col("scale") * F.col("factor")).alias("weight"))

    while True:
        now = np.zeros_like(sums)
        for l, t, tokens in weighted().groupBy("lang", "topic").agg(F.sum(F.col("tokens") * F.col("weight"))).collect():
            now[at[l, t]] = tokens
        errors.append(max(gap(now.sum(1), lang_share), gap(now.sum(0), topic_share)))
        by_lang, by_topic = raked(now, lang_share, topic_share, tolerance / 10)
        if settled(errors, tolerance):
            break
        factor *= np.outer(by_lang, by_topic)

    weights, error = weighted(), max(errors[-1], missed)
    if errors[-1] > tolerance:  # sources give way: a last step for languages and topics alone
        last = spark.createDataFrame([(l, t, float(by_lang[i] * by_topic[j])) for (l, t), (i, j) in at.items()], pair_schema)
        weights = stored(weights.join(F.broadcast(last), F.col("lang").eqNullSafe(F.col("of_lang"))
                                      & F.col("topic").eqNullSafe(F.col("of_topic")))
                         .withColumn("weight", F.col("weight") * F.col("factor")), "mixing-weights")
        have = weights.groupBy("source").agg((F.sum(F.col("tokens") * F.col("weight")) / F.first("share")).alias("reached"))
        error = max(missed, have.agg(F.max(F.abs(F.col("reached") - 1))).first()[0])
    if error > tolerance:
        warnings.warn(f"the targets of the mix contradict each other; one is missed by {error:.1%}")
    rates = stored(weights.select("source", "lang", "topic", (F.col("weight") * (keep * sums.sum())).alias("rate")),
                   "mixing-rates")
    return Mix(rates, error, len(errors) - 1)


def sample(docs: DataFrame, topic: Column, tokens: Column, seed: int = 17, **fitting) -> DataFrame:
    """Every row with its ``topic``, ``tokens``, sampling ``rate``, number of ``copies`` and whether it is ``kept``.

    ``docs`` has doc_id, source and lang; ``row`` holds the whole input row. A
    row is drawn as often as its rate says, rounded up or down by the hash of its
    doc_id, so runs repeat and rows with one doc_id share their fate. It is kept if
    it is drawn at all. Rows without tokens have rate 0.
    """
    rows = docs.select(whole_row(docs), "source", "lang", topic.alias("topic"), tokens.cast("long").alias("tokens"))
    rates = fit(rows.select("source", "lang", "topic", "tokens"), **fitting).rates
    rates = rates.select(*[F.col(c).alias(f"of_{c}") for c in ("source", "lang", "topic")], "rate")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("source", "lang", "topic")]
    chance = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    rate = F.when(F.col("tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0)
    return (rows.join(rates, same, "left")
            .select("row", "topic", "tokens", rate.alias("rate"))
            .withColumn("copies", F.ceil(F.col("rate") - chance))
            .withColumn("kept", F.col("copies") > 0))
