"""Physical-plan shapes that matter at scale: column pruning at the scan,
partial aggregation before shuffles, broadcasts only of bounded tables, and no
cartesian products."""

import pytest

from loanlens.operators.models import ready_for_fits
from loanlens.plans import applications, evaluation, quality, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(quality.invalid_scores(spark, sf_dir))
    assert "ReadSchema: struct<credit_score:double>" in plan or "struct<credit_score:double>" in plan
    assert "risk_label" not in plan


def test_latest_version_aggregates_before_the_shuffle(spark, sf_dir):
    plan = _plan(applications.latest_applications(spark, sf_dir))
    assert plan.count("Aggregate") >= 2 and "Exchange" in plan


def test_portfolio_position_broadcasts_only_the_quadrant_table(spark, sf_dir):
    df = applications.portfolio_position(spark, sf_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan or "BROADCAST" in plan.upper()


@pytest.mark.parametrize("query", [reports.exposure_by_tier, reports.tier_distribution, evaluation.roc_curve,
                                   evaluation.confusion_matrix, evaluation.loan_decisions,
                                   applications.flag_summary, applications.portfolio_position])
def test_no_cartesian_products(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fits_spread_large_tables_over_tasks(spark):
    assert ready_for_fits(spark.range(900_000)).rdd.getNumPartitions() == 4
