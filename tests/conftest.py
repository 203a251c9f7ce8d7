import os
import tempfile

import duckdb
import pytest

from loanlens.session import build_session

TABLES = ["applicants", "applications", "scored_loans", "applicant_csv_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loanlens-test-")
    session = build_session(master="local[*]", shuffle_partitions=8, conf={
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request):
    """The regular copy and the odd copy (nulls, repeated rows, repeated keys)."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def duck(table_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    yield con
    con.close()
