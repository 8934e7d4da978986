import os
import tempfile

import duckdb
import pytest

from pitwall.session import local_session

FEEDS = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="pitwall-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="pitwall-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def tables(data_root, scale):
    return os.path.join(data_root, scale)


def duck(tables_dir):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def norm(rows, digits=6):
    def fix(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(fix(x) for x in v)
        return v
    return sorted((tuple(fix(x) for x in r) for r in rows), key=repr)
