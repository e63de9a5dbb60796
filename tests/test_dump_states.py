"""Stored tables that take in dumps: replaced, late and repeated ones. All lines here are made up for the tests."""

from __future__ import annotations

import json

import pytest

from quarry.plans import projects as J
from tests.compare import assert_same, duck

JOBS = [(J.project_latest_snapshot, J.PROJECT_LATEST_SNAPSHOT_SQL), (J.project_history, J.PROJECT_HISTORY_SQL)]


def write_dumps(spark, folder, dumps: dict[str, list[dict]]) -> str:
    rows = []
    for date, records in dumps.items():
        for record in records:
            rows.append((len(rows), f"dumps/{date}/projects-000.json", len(rows), json.dumps(record)))
    lines = spark.createDataFrame(rows, "line_id long, path string, line_no long, value string")
    # a single file, so that DuckDB reads the same path
    lines.toPandas().to_parquet(f"{folder}/project_lines.parquet", index=False)
    return str(folder)


def project(i: int, status: str | None, cost: int | None = 5) -> dict:
    return {"id": f"P{i}", "status": status, "lendprojectcost": cost}


FIRST = {
    "2026-01-05": [project(1, "Active"), project(2, None), project(1, "Closed")],
    "2026-01-12": [project(2, None), project(3, "Active")],
    "2026-01-26": [project(1, "Active"), project(2, None, None), project(3, "Active")],
}


@pytest.mark.parametrize("job, sql", JOBS, ids=["snapshot", "history"])
def test_stored_tables_follow_their_dumps(spark, tmp_path, job, sql):
    store = str(tmp_path / "store")

    def check(dumps: dict, states: int) -> None:
        tables = write_dumps(spark, tmp_path, dict(sorted(dumps.items())))
        assert_same(job(spark, tables, store), duck(tables, sql))
        log = spark.read.parquet(f"{store}/applied").collect()
        assert sorted(r.dump_date.isoformat() for r in log) == sorted(dumps)
        assert len(list((tmp_path / "store" / "states").iterdir())) == states

    check(FIRST, 3)
    check(FIRST, 3)  # applied already
    check(FIRST | {"2026-02-02": [project(1, "Active"), project(4, "New")]}, 4)
    replaced = FIRST | {"2026-01-26": [project(1, "Dropped"), project(2, "New"), project(3, "Active", 9)]}
    check(replaced, 5)  # as many lines as before
    check(replaced | {"2026-01-08": [project(1, "Late")]}, 8)
    check(FIRST, 8)  # known states hold again


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_and_portfolio_match_sql(spark, data_root, scale):
    tables = str(data_root / scale)
    history = J.project_history(spark, tables)
    assert_same(history, duck(tables, J.PROJECT_HISTORY_SQL))
    assert history.filter("valid_to IS NULL").count() == history.select("id").distinct().count()
    assert_same(J.portfolio_over_time(spark, tables), duck(tables, J.PORTFOLIO_OVER_TIME_SQL))


def test_portfolio_keeps_absent_projects(spark, tmp_path):
    tables = write_dumps(spark, tmp_path, FIRST)
    got = sorted(tuple(r) for r in J.portfolio_over_time(spark, tables).selectExpr("string(dump_date)", "coalesce(status, '-')", "projects", "cost_sum").collect())
    assert got == [
        ("2026-01-05", "-", 1, 5),
        ("2026-01-05", "Closed", 1, 5),
        ("2026-01-12", "-", 1, 5),
        ("2026-01-12", "Active", 1, 5),
        ("2026-01-12", "Closed", 1, 5),
        ("2026-01-26", "-", 1, 0),
        ("2026-01-26", "Active", 2, 10),
    ]
