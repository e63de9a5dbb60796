"""Jobs over weekly JSON Lines dumps of development projects.

The input is a table of raw lines (``line_id, path, line_no, value``) where
``path`` is ``dumps/YYYY-MM-DD/<file>.json``. Jobs that store tables write
them below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators import projects as P
from quarry.plans.dump_states import stored_states
from quarry.session import job_dir
from quarry.sources.files import json_scan
from quarry.sources.json_lines import infer_json, is_blank
from quarry.sources.landing import few_listing_tasks, read_line_files
from quarry.streaming import jobs as S
from quarry.sources.tables import read_table

PROJECT_TABLE = "project_lines"


def project_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROJECT_TABLE)


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _records(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return P.records(project_lines(spark, tables_dir), *fields)


def _current(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return P.current_projects(project_lines(spark, tables_dir), *fields)


def _show(table: DataFrame) -> None:
    """The first records, the schema, the country column and the costly records."""
    table.show()
    table.printSchema()
    if "countryname" in table.columns:
        table.select("countryname").show()
    if "lendprojectcost" in table.columns:
        table.filter(F.col("lendprojectcost") >= F.lit(P.COST_THRESHOLD)).show()


def json_explore_job(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Explore the dumps as JSON Lines with an inferred schema.

    Shows a preview, the schema, the ``countryname`` column and the records
    costing at least 5,700,000; stores, shows and returns the row count per
    ``countryname`` over the whole, unfiltered table (malformed lines fall in
    the null group).
    """
    table = infer_json(spark, project_lines(spark, tables_dir).select("value"))
    if show:
        _show(table)
    # the grouped count is computed once and stored, then shown and returned
    out = job_dir(spark, "json_explore_job", _digest(tables_dir))
    table.groupBy("countryname").count().write.mode("overwrite").parquet(out)
    counts = spark.read.parquet(out)
    if show:
        counts.show()
    return counts


def json_file_explore(spark: SparkSession, path: str, show: bool = True) -> DataFrame:
    """Explore the JSON Lines files at ``path``, a file or a folder with everything below it.

    Shows what :func:`json_explore_job` shows, the number of records per
    ``countryname`` included. Returns a summary of each file with a record:
    ``file, records, corrupt, countries, costly``.
    """
    table = json_scan(spark, path, with_path=True)
    if show:
        _show(table.drop("_file"))
        if "countryname" in table.columns:
            table.groupBy("countryname").count().show()
    return P.file_summary(table)


def project_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the inferred schema, nested ones included."""
    table = infer_json(spark, project_lines(spark, tables_dir).select("value"))
    rows = P.schema_rows(table.schema)
    return spark.createDataFrame(rows, "path string, type string, nullable boolean")


def project_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` records in line order with their key columns."""
    first = (
        project_lines(spark, tables_dir)
        .filter(~is_blank("value"))
        .orderBy("line_id")
        .limit(n)
    )
    return P.parse_lines(first).select(
        "line_id",
        F.col("rec.id").alias("id"),
        F.col("rec.countryname").alias("countryname"),
        F.col("rec.lendprojectcost").alias("lendprojectcost"),
    )


def project_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``countryname`` of every non-blank line, duplicates and nulls kept."""
    parsed = P.parse_lines(project_lines(spark, tables_dir))
    return parsed.filter(~F.col("blank")).select("line_id", F.col("rec.countryname").alias("countryname"))


def project_cost_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole records whose ``lendprojectcost`` is at least 5,700,000."""
    return P.costly(_records(spark, tables_dir)).select(
        "line_id",
        "value",
        F.col("rec.id").alias("id"),
        F.col("rec.countryname").alias("countryname"),
        F.col("rec.lendprojectcost").alias("lendprojectcost"),
    )


def costly_projects_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, records reaching 5,700,000 and the sum of their costs."""
    return P.costly_by_country(_records(spark, tables_dir, "countryname", "lendprojectcost"))


def project_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write non-blank lines that are not JSON objects to their own table."""
    out = output or job_dir(spark, "project_quarantine", _digest(tables_dir))
    P.quarantine(project_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def project_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed records partitioned by ``dump_date``, plus a quarantine table.

    Writes ``records/`` (partitioned by dump date) and ``quarantine/`` below
    ``output`` and returns the typed records read back from storage.
    """
    out = output or job_dir(spark, "project_ingest", _digest(tables_dir))
    lines = project_lines(spark, tables_dir)
    P.quarantine(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    P.typed(P.records(lines)).write.mode("overwrite").partitionBy("dump_date").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").select(*P.TYPED_COLUMNS)


SNAPSHOT_COLUMNS = [
    "id",
    "dump_date",
    "line_id",
    "countryname",
    "regionname",
    "status",
    "lendprojectcost",
    "totalamt",
    "closingdate",
]


def _merge_latest(rows: DataFrame) -> DataFrame:
    """One row per id: the latest by (dump_date, line_no, line_id)."""
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "dump_date", "line_id")]
    best = F.max(F.struct("dump_date", "line_no", "line_id", *rest)).alias("b")
    return rows.groupBy("id").agg(best).select("id", "b.*")


def project_latest_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the dumps one at a time, in date order, into a stored table of current records.

    An upsert inserts new ids and replaces a record by one from a later dump (of
    several there, the one with the largest line number, then line id). The
    table after each dump is kept (see ``dump_states``), with a log of the dumps
    applied: a dump that is applied already changes nothing, and one that was
    replaced is applied anew with all later ones.
    """
    store = store or job_dir(spark, "project_snapshot", _digest(tables_dir))
    lines = project_lines(spark, tables_dir)
    recs = P.records(lines).filter(F.col("rec.id").isNotNull() & F.col("dump_date").isNotNull())
    rows = recs.select(
        F.col("rec.id").alias("id"),
        "dump_date",
        "line_no",
        "line_id",
        *[F.col(f"rec.{c}").alias(c) for c in ("countryname", "regionname", "status", "lendprojectcost", "totalamt")],
        F.col("rec.closingdate").try_cast("timestamp").alias("closingdate"),
    )

    def upsert(before: DataFrame | None, dump: DataFrame) -> DataFrame:
        return _merge_latest(dump if before is None else before.unionByName(dump))

    states = stored_states(spark, lines, rows, store, upsert)
    if not states:
        return rows.limit(0).select(*SNAPSHOT_COLUMNS)
    return spark.read.parquet(states[-1]).select(*SNAPSHOT_COLUMNS)


def project_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Versions of each project's status and cost, with the dates between which they held.

    The stored history takes in one dump at a time, as the table of current
    records does: each step touches open versions only, and those that a dump
    ends are written once.
    """
    store = store or job_dir(spark, "project_history", _digest(tables_dir))
    lines = project_lines(spark, tables_dir)
    states = stored_states(spark, lines, P.per_dump(P.records(lines, "id", "status", "lendprojectcost")), store, P.applied_history, ("open",))
    columns = "id string, valid_from date, valid_to date, status string, lendprojectcost bigint, dumps bigint"
    if not states:
        return spark.createDataFrame([], columns)
    ended = [spark.read.parquet(path).filter("open = 0") for path in states]
    versions = reduce(DataFrame.unionByName, ended, spark.read.parquet(states[-1]).filter("open = 1"))
    return versions.select(*[c.split()[0] for c in columns.split(", ")])


def portfolio_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and cost of projects per status after each dump."""
    return P.portfolio_over_time(_records(spark, tables_dir, "id", "status", "lendprojectcost"))


def project_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field changes of each project between consecutive dumps it appears in."""
    return P.changes(_records(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of projects between consecutive dumps, per (old, new) pair."""
    return P.status_transitions(_records(spark, tables_dir, "id", "status"))


def sector_theme_patterns(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Sectors and themes that at least 1% of the current projects have together, and how much more often than by chance."""
    return P.frequent_patterns(P.project_items(_current(spark, tables_dir, "majorsector_percent", "mjtheme")), share)


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings of ``countryname`` grouped by a normalised form."""
    return P.country_name_variants(_records(spark, tables_dir, "countryname"))


def project_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, nulls and distinct values of every top-level field."""
    recs = _records(spark, tables_dir).select("value")
    return P.field_profile(recs)


def country_cost_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country over current projects: count and cost statistics."""
    return P.country_cost_stats(_current(spark, tables_dir, "countryname", "lendprojectcost"))


def region_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current projects and committed cost per region and status."""
    return P.region_status_counts(_current(spark, tables_dir, "regionname", "status", "lendprojectcost"))


def top_projects_per_country(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` costliest current projects of each country."""
    return P.top_per_country(_current(spark, tables_dir, "countryname", "lendprojectcost"), k)


def sector_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current projects' costs split across their major sectors."""
    return P.sector_cost_share(_current(spark, tables_dir, "lendprojectcost", "majorsector_percent"))


def theme_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current projects per major theme."""
    return P.theme_counts(_current(spark, tables_dir, "mjtheme"))


def approval_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current projects, committed cost and closed projects per approval year."""
    return P.approval_year_stats(_current(spark, tables_dir, "approvalfy", "lendprojectcost", "status"))


def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the cost of current projects."""
    return P.cost_quantiles(_current(spark, tables_dir, "lendprojectcost"))


def project_docs_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document of each current project."""
    return P.docs_flat(_current(spark, tables_dir, "projectdocs"))


def project_dump_stream(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    trigger: dict = S.AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest dump files as they land, each line once, resuming after a stop.

    Typed records are appended to ``records/`` (partitioned by dump date)
    and malformed lines to ``quarantine/`` below ``store``. Returns the
    stored records.
    """
    store = store or job_dir(spark, "project_dump_stream", _digest(landing))
    with few_listing_tasks(spark):
        lines = read_line_files(spark, landing, max_files_per_trigger)
        query = S.project_dump_ingest(
            lines, f"{store}/records", f"{store}/quarantine", f"{store}/checkpoint", trigger,
            state_partitions=S.cluster_partitions(spark),
        )
        query.awaitTermination()
    try:
        stored = spark.read.parquet(f"{store}/records")
    except AnalysisException:
        return spark.createDataFrame(
            [], "line_id bigint, dump_date date, id string, countryname string, status string, lendprojectcost bigint"
        )
    return stored.select("line_id", "dump_date", "id", "countryname", "status", "lendprojectcost")


# DuckDB statements stating the same results over the table ``project_lines``;
# the test suite runs them as an independent check of the Spark jobs.
PROJECT_RECORDS_SQL = r"""
WITH lines AS (
  SELECT line_id, path, line_no, value,
         NOT regexp_full_match(value, '\s*') AS nonblank,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM project_lines),
recs AS (
  SELECT line_id, path, line_no, value,
         TRY_CAST(regexp_extract(path, 'dumps/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS dump_date,
         value->>'$.id' AS id, value->>'$.countryname' AS countryname,
         value->>'$.regionname' AS regionname, value->>'$.status' AS status,
         CAST(value->>'$.lendprojectcost' AS BIGINT) AS lendprojectcost,
         CAST(value->>'$.totalamt' AS BIGINT) AS totalamt,
         CAST(value->>'$.approvalfy' AS BIGINT) AS approvalfy,
         value->>'$.closingdate' AS closingdate
  FROM lines WHERE nonblank AND is_object),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dump_date DESC, line_no DESC, line_id DESC) AS rn
    FROM recs WHERE id IS NOT NULL) WHERE rn = 1)
"""

JSON_EXPLORE_COUNTS_SQL = PROJECT_RECORDS_SQL + """
SELECT CASE WHEN is_object THEN value->>'$.countryname' END AS countryname, count(*) AS count
FROM lines WHERE nonblank GROUP BY 1
"""

COSTLY_PROJECTS_BY_COUNTRY_SQL = PROJECT_RECORDS_SQL + """
SELECT countryname, count(*) AS records, sum(lendprojectcost) AS cost_sum
FROM recs WHERE lendprojectcost >= 5700000 GROUP BY countryname
"""

PROJECT_COST_FILTER_SQL = PROJECT_RECORDS_SQL + """
SELECT line_id, value, id, countryname, lendprojectcost FROM recs WHERE lendprojectcost >= 5700000
"""

PROJECT_COUNTRY_NAMES_SQL = PROJECT_RECORDS_SQL + """
SELECT line_id, CASE WHEN is_object THEN value->>'$.countryname' END AS countryname
FROM lines WHERE nonblank
"""

PROJECT_PREVIEW_SQL = PROJECT_RECORDS_SQL + """
SELECT line_id,
       CASE WHEN is_object THEN value->>'$.id' END AS id,
       CASE WHEN is_object THEN value->>'$.countryname' END AS countryname,
       CASE WHEN is_object THEN CAST(value->>'$.lendprojectcost' AS BIGINT) END AS lendprojectcost
FROM lines WHERE nonblank ORDER BY line_id LIMIT 20
"""

PROJECT_QUARANTINE_SQL = PROJECT_RECORDS_SQL + """
SELECT line_id, path, line_no, value FROM lines WHERE nonblank AND NOT is_object
"""

COUNTRY_COST_STATS_SQL = PROJECT_RECORDS_SQL + """
SELECT countryname, count(*) AS projects, count(lendprojectcost) AS costed,
       sum(lendprojectcost) AS cost_sum, sum(lendprojectcost) / count(lendprojectcost) AS cost_avg,
       max(lendprojectcost) AS cost_max
FROM cur GROUP BY countryname
"""

REGION_STATUS_COUNTS_SQL = PROJECT_RECORDS_SQL + """
SELECT regionname, status, count(*) AS projects, coalesce(sum(lendprojectcost), 0) AS cost_sum
FROM cur GROUP BY regionname, status
"""

APPROVAL_YEAR_STATS_SQL = PROJECT_RECORDS_SQL + """
SELECT approvalfy, count(*) AS projects, coalesce(sum(lendprojectcost), 0) AS cost_sum,
       count(*) FILTER (WHERE status = 'Closed') AS closed
FROM cur GROUP BY approvalfy
"""

TOP_PROJECTS_PER_COUNTRY_SQL = PROJECT_RECORDS_SQL + """
SELECT countryname, rank, id, lendprojectcost FROM (
  SELECT countryname, id, lendprojectcost,
         CAST(row_number() OVER (PARTITION BY countryname ORDER BY lendprojectcost DESC, id) AS INTEGER) AS rank
  FROM cur WHERE countryname IS NOT NULL AND lendprojectcost IS NOT NULL)
WHERE rank <= 3
"""

THEME_COUNTS_SQL = PROJECT_RECORDS_SQL + """
SELECT theme, count(*) AS projects FROM (
  SELECT DISTINCT id, unnest(CAST(json_extract(value, '$.mjtheme') AS VARCHAR[])) AS theme FROM cur)
WHERE theme IS NOT NULL GROUP BY theme
"""

SECTOR_COST_SHARE_SQL = PROJECT_RECORDS_SQL + """,
entries AS (
  SELECT id, coalesce(lendprojectcost, 0) AS cost,
         unnest(CAST(json_extract(value, '$.majorsector_percent') AS STRUCT("Name" VARCHAR, "Percent" BIGINT)[])) AS s
  FROM cur)
SELECT s."Name" AS sector, count(DISTINCT id) AS projects,
       CAST(sum(coalesce(CAST(cost AS HUGEINT) * s."Percent", 0)) AS DOUBLE) / 100.0 AS weighted_cost
FROM entries WHERE s."Name" IS NOT NULL GROUP BY s."Name"
"""

PROJECT_LATEST_SNAPSHOT_SQL = PROJECT_RECORDS_SQL + """
SELECT id, dump_date, line_id, countryname, regionname, status, lendprojectcost, totalamt,
       CAST(closingdate AS TIMESTAMPTZ) AS closingdate
FROM cur
"""

PER_DUMP_SQL = PROJECT_RECORDS_SQL + """,
per_dump AS (
  SELECT id, dump_date, status, lendprojectcost FROM (
    SELECT *, row_number() OVER (PARTITION BY id, dump_date ORDER BY line_no DESC, line_id DESC) AS rn
    FROM recs WHERE id IS NOT NULL)
  WHERE rn = 1)
"""

PROJECT_HISTORY_SQL = PER_DUMP_SQL + """,
steps AS (
  SELECT *, coalesce(status IS DISTINCT FROM lag(status) OVER w
                     OR lendprojectcost IS DISTINCT FROM lag(lendprojectcost) OVER w
                     OR row_number() OVER w = 1, true) AS opens
  FROM per_dump WINDOW w AS (PARTITION BY id ORDER BY dump_date)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY dump_date) AS nth FROM steps),
versions AS (
  SELECT id, nth, min(dump_date) AS valid_from, any_value(status) AS status,
         any_value(lendprojectcost) AS lendprojectcost, count(*) AS dumps
  FROM numbered GROUP BY id, nth)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY nth) AS valid_to,
       status, lendprojectcost, dumps
FROM versions
"""

PORTFOLIO_OVER_TIME_SQL = PER_DUMP_SQL + """,
dates AS (SELECT DISTINCT dump_date AS d FROM per_dump),
latest AS (
  SELECT d, status, lendprojectcost,
         row_number() OVER (PARTITION BY d, id ORDER BY dump_date DESC) AS rn
  FROM dates JOIN per_dump ON dump_date <= d)
SELECT d AS dump_date, status, count(*) AS projects, coalesce(sum(lendprojectcost), 0) AS cost_sum
FROM latest WHERE rn = 1 GROUP BY d, status
"""

PROJECT_DOCS_FLAT_SQL = PROJECT_RECORDS_SQL + """,
docs AS (
  SELECT id, CAST(json_extract(value, '$.projectdocs') AS JSON[]) AS d FROM cur)
SELECT id, CAST(i AS INTEGER) AS pos, d[i + 1]->>'$.DocType' AS doc_type,
       CAST(try_strptime(d[i + 1]->>'$.DocDate', '%d-%b-%Y') AS DATE) AS doc_date,
       d[i + 1]->>'$.EntityID' AS entity_id
FROM docs, LATERAL (SELECT unnest(range(len(d))) AS i)
"""
