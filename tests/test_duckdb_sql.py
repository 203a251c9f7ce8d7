"""Every query that has a DuckDB statement (``<NAME>_SQL`` beside it) must
return the same rows as DuckDB running that statement over the same tables."""

import importlib
import inspect

import pytest

from compare import assert_same_rows

PLAN_MODULES = ["plans.quality", "plans.reports", "plans.evaluation", "plans.applications", "plans.profiling",
                "plans.hypothesis", "plans.modeling", "plans.monitoring", "plans.storage", "streaming.volume_stream"]


def _pairs():
    out = []
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"loanlens.{name}")
        except ModuleNotFoundError:
            continue
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, fname.upper() + "_SQL", None)
            if sql is not None and fn.__module__ == mod.__name__:
                out.append(pytest.param(fn, sql, id=fname))
    return out


@pytest.mark.parametrize("query,sql", _pairs())
def test_matches_duckdb_statement(spark, duck, table_dir, query, sql):
    got = query(spark, table_dir)
    want = duck.execute(sql)
    want_cols = [d[0] for d in want.description]
    rows = want.fetchall()
    assert got.columns == want_cols
    assert_same_rows([tuple(r) for r in got.collect()], rows, rel=1e-9, abs_=1e-7)
