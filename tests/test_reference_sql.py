"""Each query equals its DuckDB statement over the same raw tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from parcelpulse import jobs
from parcelpulse.sources.tables import ALL_TABLES, table_path

from .compare import assert_same_rows

PACKAGE = Path(jobs.__file__).resolve().parent
SQL_FILES = sorted([*PACKAGE.glob("plans/*.sql"), *PACKAGE.glob("streaming/*.sql")])


def _duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    d = f"{data_root}/{request.param}"
    con = _duck(d)
    yield d, con
    con.close()


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, sample, sql_file):
    data_dir, con = sample
    df = getattr(jobs, sql_file.stem)(spark, data_dir)
    rel = con.sql(sql_file.read_text())
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall(), df.columns)
