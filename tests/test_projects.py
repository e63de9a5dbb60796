"""Project-dump jobs against DuckDB statements and hand-made lines."""

from __future__ import annotations

import pytest

from quarry.plans import projects as J
from tests.compare import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (lambda s, d: J.json_explore_job(s, d, show=False), J.JSON_EXPLORE_COUNTS_SQL),
        (J.costly_projects_by_country, J.COSTLY_PROJECTS_BY_COUNTRY_SQL),
        (J.project_cost_filter, J.PROJECT_COST_FILTER_SQL),
        (J.project_country_names, J.PROJECT_COUNTRY_NAMES_SQL),
        (J.project_preview, J.PROJECT_PREVIEW_SQL),
        (J.project_quarantine, J.PROJECT_QUARANTINE_SQL),
        (J.country_cost_stats, J.COUNTRY_COST_STATS_SQL),
        (J.region_status_counts, J.REGION_STATUS_COUNTS_SQL),
        (J.approval_year_stats, J.APPROVAL_YEAR_STATS_SQL),
        (J.top_projects_per_country, J.TOP_PROJECTS_PER_COUNTRY_SQL),
        (J.theme_counts, J.THEME_COUNTS_SQL),
        (J.sector_cost_share, J.SECTOR_COST_SHARE_SQL),
        (J.project_latest_snapshot, J.PROJECT_LATEST_SNAPSHOT_SQL),
        (J.project_docs_flat, J.PROJECT_DOCS_FLAT_SQL),
    ],
    ids=[
        "json_explore_job",
        "costly_projects_by_country",
        "project_cost_filter",
        "project_country_names",
        "project_preview",
        "project_quarantine",
        "country_cost_stats",
        "region_status_counts",
        "approval_year_stats",
        "top_projects_per_country",
        "theme_counts",
        "sector_cost_share",
        "project_latest_snapshot",
        "project_docs_flat",
    ],
)
def test_project_jobs_match_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium, sql))


def test_snapshot_upserts_dump_by_dump_and_logs_each_dump(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = J.project_latest_snapshot(spark, small, store).collect()
    dumps = {r.d for r in J.project_lines(spark, small).selectExpr("regexp_extract(path, 'dumps/([0-9-]+)/', 1) AS d").collect()}
    log = spark.read.parquet(f"{store}/applied").collect()
    assert {r.dump_date.isoformat() for r in log} == dumps
    assert len({r.state for r in log}) == len(log) == len(dumps)  # a version for each dump
    assert sorted(J.project_latest_snapshot(spark, small, store).collect()) == sorted(first)
    assert spark.read.parquet(f"{store}/applied").count() == len(dumps)
