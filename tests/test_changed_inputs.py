"""Jobs over inputs that change, break or are out of range, on rows that the tests build."""

import os
import subprocess
import sys

import pytest

from loanlens.operators import quantiles
from loanlens.plans import applications, hypothesis, reports
from loanlens.sources.tables import RAW_APPLICANT_SCHEMA


def test_reports_read_only_their_columns(spark, small_dir):
    plan = reports.tier_distribution(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<risk_label:string>" in plan


def test_flags_need_no_applicants(spark, small_dir, tmp_path):
    os.symlink(os.path.join(small_dir, "applications.parquet"), tmp_path / "applications.parquet")
    for job in (applications.risk_factors, applications.risk_flags, applications.flag_summary):
        assert job(spark, str(tmp_path)).count() > 0


def test_tied_values_cost_one_row(spark):
    df = spark.range(30_000).selectExpr("cast(id % 3 as double) as x")
    assert quantiles.exact_quantiles(df, ["x"], [0.2, 0.5, 0.9])[("x",)] == {"n": 30_000, 0.2: 0.0, 0.5: 1.0, 0.9: 2.0}


GOOD = "CUST1,30,Employed,50000.0,1000.0,12,700.0,0.5,20.0,0,0.02,Low"


def test_oversized_score_is_quarantined(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "applicants.parquet"))
    first = raw.orderBy("row_id").select([f.name for f in RAW_APPLICANT_SCHEMA.fields])
    huge = first.limit(1).selectExpr(*[f"{'1e12D' if c == 'credit_score' else repr('NEW') if c == 'customer_id' else c} as {c}"
                                       for c in first.columns])
    first.unionByName(huge).write.parquet(str(tmp_path / "applicants.parquet"))
    assert reports.clean_table(spark, str(tmp_path)).where("customer_id = 'NEW'").count() == 0


def test_one_collinear_pair_leaves_other_factors(spark):
    rows = [(float(i), 2.0 * i, float(i * i % 17), 5.0, float(i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    found = dict(hypothesis.vif(df, ["a", "b", "c", "d"]))
    assert found["a"] is None and found["b"] is None and found["d"] is None and found["c"] >= 1
    assert hypothesis.ols_fit(df, "y", ["a", "b", "c", "d"])["dof"] == 60 - 2 - 1


def test_launcher_chooses_the_cluster():
    code = ("from loanlens.session import build_session; s = build_session();"
            "print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.sql.shuffle.partitions=77 pyspark-shell"}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout
    assert out.split()[-2:] == ["local[1]", "77"]
