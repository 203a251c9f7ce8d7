"""Cleaning and validation of the raw applicant table.

The pipeline, in order: keep each customer's first row, fill the four gappy
columns with exact medians, truncate scores to integers, trim income and then
loan amount to their 1st..99th percentiles, tidy status and tier text, move
rule-breaking rows to a quarantine, and derive the affordability columns.

Statistics (medians, trim bounds) are small scalars computed by distributed
aggregations and applied as literals, so the clean plan stays a single scan,
one shuffle for de-duplication and narrow steps.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import exprs as X
from loanlens.operators.quantiles import exact_quantile_scalars

RAW_COLUMNS = ["row_id", "customer_id", "age", "employment_status", "income", "loan_amount",
               "loan_tenure", "credit_score", "credit_utilization", "repayment_history",
               "num_defaults", "debt_to_income_ratio", "risk_label"]
CLEAN_COLUMNS = RAW_COLUMNS + ["monthly_emi", "emi_to_income_ratio", "risk_score_numeric"]
DOUBLE_COLUMNS = ["income", "loan_amount", "credit_score", "credit_utilization",
                  "repayment_history", "debt_to_income_ratio"]
IMPUTED_COLUMNS = ["income", "credit_score", "credit_utilization", "repayment_history"]
INT_COLUMNS = ["credit_score", "repayment_history", "age", "loan_tenure", "num_defaults"]
TEXT_COLUMNS = ["employment_status", "risk_label"]
TRIM_COLUMNS = ["income", "loan_amount"]


def missing_counts(df: DataFrame, cols=None, nan_is_missing: bool = True) -> DataFrame:
    """One row: for each column, rows where it is null (or NaN for doubles)."""
    cols = cols or df.columns
    dtypes = dict(df.dtypes)
    aggs = []
    for c in cols:
        miss = F.col(c).isNull()
        if nan_is_missing and dtypes[c] in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(X.count_if(miss).alias(c))
    return df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)


def dedup_first(df: DataFrame, key: str = "customer_id", order: str = "row_id") -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key``.

    ``min`` of a struct led by the (unique) order column is an aggregate, so
    each task first keeps one row per key it sees; a customer with millions of
    repeats costs one row per task in the shuffle, not one task for them all.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return (df.groupBy(key).agg(packed)
            .select(F.col(f"_first.{order}").alias(order), F.col(key),
                    *[F.col(f"_first.{c}").alias(c) for c in others])
            .select(*df.columns))


def denan(df: DataFrame, cols=DOUBLE_COLUMNS) -> DataFrame:
    """Turn NaN into null in the given double columns."""
    return df.withColumns({c: X.nan_to_null(c) for c in cols if c in df.columns})


def column_medians(df: DataFrame, cols=IMPUTED_COLUMNS) -> dict:
    """Exact medians (mean of the two middle values for an even count)."""
    q = exact_quantile_scalars(df, cols, [0.5])
    return {c: q[c][0.5] for c in cols}


def impute(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls with the given per-column literals."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double"))
                           for c, v in values.items() if v is not None})


def cast_ints(df: DataFrame, cols=INT_COLUMNS) -> DataFrame:
    """Truncate toward zero to int; a value beyond the int range becomes null, which the rules then report."""
    return df.withColumns({c: F.col(c).try_cast("int") for c in cols})


@dataclass
class TrimStep:
    column_name: str
    lower: float | None
    upper: float | None


def trim_bounds_exact(df: DataFrame, column: str, lo: float = 0.01, hi: float = 0.99) -> TrimStep:
    q = exact_quantile_scalars(df, [column], [lo, hi])[column]
    return TrimStep(column, q[lo], q[hi])


def keep_between(df: DataFrame, step: TrimStep) -> DataFrame:
    if step.lower is None:
        return df.limit(0)
    return df.filter(F.col(step.column_name).between(F.lit(step.lower), F.lit(step.upper)))


def trim_quantiles(df: DataFrame, cols=TRIM_COLUMNS, lo: float = 0.01, hi: float = 0.99,
                   bounds_fn=trim_bounds_exact) -> tuple[DataFrame, list[TrimStep]]:
    """Trim each column in turn; later bounds are computed over earlier survivors."""
    steps = []
    for c in cols:
        step = bounds_fn(df, c, lo, hi)
        steps.append(step)
        df = keep_between(df, step)
    return df, steps


def standardize_columns(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    return df.withColumns({c: X.standardize_text(c) for c in cols})


def rule_checks() -> list[tuple[str, Column]]:
    """The nine data-quality rules; ranges are inclusive, null fails."""
    c = F.col
    no_nulls = F.lit(True)
    for name in RAW_COLUMNS:
        no_nulls = no_nulls & c(name).isNotNull()
    return [
        ("score_range", c("credit_score").between(300, 850)),
        ("utilization_range", c("credit_utilization").between(0, 1)),
        ("age_range", c("age").between(18, 100)),
        ("income_positive", c("income") > 0),
        ("loan_positive", c("loan_amount") > 0),
        ("repayment_range", c("repayment_history").between(0, 24)),
        ("defaults_nonnegative", c("num_defaults") >= 0),
        ("known_tier", c("risk_label").isin(*X.TIERS)),
        ("no_nulls", no_nulls),
    ]


RULE_NAMES = ["score_range", "utilization_range", "age_range", "income_positive", "loan_positive",
              "repayment_range", "defaults_nonnegative", "known_tier", "no_nulls"]


def broken_rules(rules=None) -> Column:
    """Array of the names of the rules a row breaks (empty when valid)."""
    rules = rules or rule_checks()
    flags = [F.when(F.coalesce(test, F.lit(False)), F.lit(None).cast("string")).otherwise(F.lit(name))
             for name, test in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def rule_failure_counts(df: DataFrame) -> DataFrame:
    """One row per rule with the rows breaking it; every rule always present."""
    rules = rule_checks()
    counts = df.agg(*[X.count_if(~F.coalesce(t, F.lit(False))).alias(n) for n, t in rules])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("failing_rows")) for n, _ in rules])))


def add_affordability(df: DataFrame) -> DataFrame:
    """Monthly instalment, its share of monthly income, and the tier code."""
    out = df.withColumn("monthly_emi", X.monthly_emi())
    return out.withColumns({
        "emi_to_income_ratio": X.emi_to_income("monthly_emi"),
        "risk_score_numeric": X.tier_code("risk_label"),
    })


@dataclass
class CleanBuild:
    """Every stage of one cleaning run, with the statistics it used."""
    raw: DataFrame
    deduped: DataFrame
    medians: dict
    filled: DataFrame
    trims: list = field(default_factory=list)
    trimmed: DataFrame = None
    standardized: DataFrame = None
    clean: DataFrame = None
    quarantine: DataFrame = None


def clean_pipeline(raw: DataFrame, bounds_fn=trim_bounds_exact, persist=None, materialize=None,
                   order: str = "row_id", extra: tuple = ()) -> CleanBuild:
    """Raw applicants to the validated clean table plus its quarantine.

    A customer's first row is the one with the smallest ``order``, which may be
    a struct. Columns named in ``extra`` are carried along.

    With a storage level, the de-duplicated and the clean tables are persisted
    so the statistics passes and later readers do not repeat the shuffle.
    ``materialize`` (such as a reliable checkpoint) is applied to both first,
    which also keeps the plans of everything built on them small.
    """
    raw = raw.select(*dict.fromkeys([*RAW_COLUMNS, *extra, order]))
    deduped = dedup_first(raw, order=order)
    if materialize is not None:
        deduped = materialize(deduped)
    if persist is not None:
        deduped = deduped.persist(persist)
    nonan = denan(deduped)
    medians = column_medians(nonan)
    filled = cast_ints(impute(nonan, medians))
    trimmed, trims = trim_quantiles(filled, bounds_fn=bounds_fn)
    standardized = standardize_columns(trimmed)
    checked = standardized.withColumn("broken_rules", broken_rules())
    clean = add_affordability(checked.filter(F.size("broken_rules") == 0)).select(*CLEAN_COLUMNS, *extra)
    quarantine = checked.filter(F.size("broken_rules") > 0)
    if materialize is not None:
        clean = materialize(clean)
    if persist is not None:
        clean = clean.persist(persist)
    return CleanBuild(raw, deduped, medians, filled, trims, trimmed, standardized, clean, quarantine)
