"""The cleaning pipeline on a small table of odd rows built here (made up for
the test): repeats, NaN and nulls, untidy text, unknown tiers, values out of
range, and a very long status."""

import math

from loanlens.operators import cleaning as C
from loanlens.sources.tables import RAW_APPLICANT_SCHEMA


def _row(rid, cid, **kw):
    base = dict(age=40, employment_status="Employed", income=50000.0, loan_amount=20000.0, loan_tenure=36,
                credit_score=700.0, credit_utilization=0.3, repayment_history=20.0, num_defaults=0,
                debt_to_income_ratio=0.4, risk_label="Low")
    base.update(kw)
    return (rid, cid, base["age"], base["employment_status"], base["income"], base["loan_amount"],
            base["loan_tenure"], base["credit_score"], base["credit_utilization"], base["repayment_history"],
            base["num_defaults"], base["debt_to_income_ratio"], base["risk_label"])


def test_odd_rows_through_cleaning(spark):
    rows = [_row(i, f"C{i:05d}", income=40000.0 + i * 100, loan_amount=10000.0 + i * 50) for i in range(200)]
    rows += [
        _row(500, "C00003", income=45000.0),                           # repeat of an earlier customer
        _row(501, "X1", employment_status=" sELF-employed\t", risk_label=" LOW"),
        _row(502, "X2", risk_label="Very High"),                      # unknown tier
        _row(503, "X3", credit_score=900.0),                          # score out of range
        _row(504, "X4", credit_utilization=float("nan")),             # NaN is filled like null
        _row(505, "X5", income=None, credit_score=None),              # filled with medians
        _row(506, "X6", age=17),
        _row(507, "X7", num_defaults=-1, repayment_history=25.0),     # breaks two rules
        _row(508, "X8", employment_status="x" * 600),                 # very long, kept as a status
        _row(509, "X9", loan_tenure=0),                               # valid, but no instalment
    ]
    raw = spark.createDataFrame(rows, RAW_APPLICANT_SCHEMA)
    build = C.clean_pipeline(raw)
    clean = {r["row_id"]: r for r in build.clean.collect()}
    quarantine = {r["row_id"]: sorted(r["broken_rules"]) for r in build.quarantine.collect()}

    assert 500 not in clean and 500 not in quarantine               # dropped as a repeat
    assert clean[501]["employment_status"] == "Self-Employed" and clean[501]["risk_label"] == "Low"
    assert quarantine[502] == ["known_tier"]
    assert quarantine[503] == ["score_range"]
    assert clean[504]["credit_utilization"] == build.medians["credit_utilization"]
    assert clean[505]["credit_score"] == math.trunc(build.medians["credit_score"])
    assert quarantine[506] == ["age_range"]
    assert quarantine[507] == ["defaults_nonnegative", "repayment_range"]
    assert clean[508]["employment_status"] == "X" + "x" * 599
    assert clean[509]["monthly_emi"] is None and clean[509]["emi_to_income_ratio"] is None
    kept = len(clean) + len(quarantine)
    assert kept == build.trimmed.count() and kept < len(rows) - 1  # the trims remove the tails too
