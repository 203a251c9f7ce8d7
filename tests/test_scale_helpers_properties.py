"""Property tests of the scale helpers against NumPy and pandas on random
inputs with many ties and a small bracket limit, so the refinement paths run."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlens.operators import quantiles as Q
from loanlens.operators.ranks import value_ranks
from loanlens.plans import modeling

values = st.lists(st.integers(min_value=-50, max_value=50).map(lambda v: v / 4.0), min_size=1, max_size=400)
probs = st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=1, max_size=3, unique=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, ps=probs)
def test_exact_quantiles_property(spark, vals, ps):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    res = Q.exact_quantiles(df, ["x"], ps)[("x",)]
    for p in ps:
        assert res[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values)
def test_mid_ranks_property(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r["value"]: r["midrank"] for r in value_ranks(df, "v").collect()}
    want = pd.Series(vals).rank(method="average")
    for v, r in zip(vals, want):
        assert got[v] == pytest.approx(r)


def test_segment_fits_start_at_stored_rows(spark, small_dir, monkeypatch):
    """Steps that decode persisted rows, or carry the cleaning's plan along, took most of the time."""
    given = []

    def stop(data, k):
        given.append(data)
        raise LookupError

    monkeypatch.setattr(modeling, "_kmeans_best", stop)
    with pytest.raises(LookupError):
        modeling.find_segments(spark, small_dir, 3)
    level, plan = given[0].storageLevel, given[0]._jdf.queryExecution().toString()
    assert not (level.useMemory or level.useDisk) and "FileScan" not in plan
