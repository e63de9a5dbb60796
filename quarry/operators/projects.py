"""Development-project records parsed from weekly JSON Lines dumps.

A dump is a folder ``dumps/YYYY-MM-DD/`` of JSON Lines files. The same
project appears in many dumps; the *current* record of a project is the one
from its latest dump (ties to the largest line number, then line id). Every
operator here is a plain DataFrame transform; "latest record" is a
``groupBy(id)`` with ``max`` over a struct, which combines map-side and never
collects a project's history into one place.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.json_lines import CORRUPT, is_blank, object_fields, parse_object, single_object

# Fields read from every project line, with the types they are read as.
PROJECT_SCHEMA = ", ".join(
    [
        "id string",
        "project_name string",
        "countryname string",
        "regionname string",
        "status string",
        "lendprojectcost bigint",
        "totalamt bigint",
        "approvalfy bigint",
        "boardapprovaldate string",
        "closingdate string",
        "majorsector_percent array<struct<Name: string, Percent: bigint>>",
        "mjtheme array<string>",
        "projectdocs array<struct<DocType: string, DocDate: string, EntityID: string>>",
    ]
)

# Columns of a typed project record, in output order.
TYPED_COLUMNS = [
    "line_id",
    "dump_date",
    "id",
    "project_name",
    "countryname",
    "regionname",
    "status",
    "lendprojectcost",
    "totalamt",
    "boardapprovaldate",
    "closingdate",
    "sectors",
    "themes",
]

COST_THRESHOLD = 5_700_000


def dump_date(path: Column | str) -> Column:
    """The date of the dump folder ``dumps/YYYY-MM-DD/`` in ``path``."""
    p = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(p, r"dumps/(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def schema_of(fields: tuple[str, ...]) -> str:
    """The part of :data:`PROJECT_SCHEMA` that has ``fields``; all of it if none are named."""
    kinds = T.StructType.fromDDL(PROJECT_SCHEMA)
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds if not fields or f.name in fields)


def parse_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Every line with ``blank``, ``valid`` (a JSON object) and the parsed ``rec`` (of ``fields`` only, if any are named)."""
    parsed = lines.select("*", is_blank("value").alias("blank"), F.explode(parse_object("value", schema_of(fields))).alias("parsed"))
    rec = F.when(~F.col("blank"), single_object(F.col("parsed")))
    return parsed.withColumn("rec", rec).withColumn("valid", F.col("rec").isNotNull()).drop("parsed")


def records(lines: DataFrame, *fields: str) -> DataFrame:
    """Non-blank lines that are JSON objects, with ``dump_date`` and ``rec`` (of ``fields`` only, if any are named)."""
    return (
        parse_lines(lines, *fields)
        .filter(F.col("valid"))
        .withColumn("dump_date", dump_date("path"))
        .drop("blank", "valid")
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not a single JSON object, unchanged."""
    return (
        parse_lines(lines)
        .filter(~F.col("blank") & ~F.col("valid"))
        .select("line_id", "path", "line_no", "value")
    )


def typed(recs: DataFrame) -> DataFrame:
    """The typed project record of each parsed line (see :data:`TYPED_COLUMNS`)."""
    r = F.col("rec")
    return recs.select(
        "line_id",
        "dump_date",
        r["id"].alias("id"),
        r["project_name"].alias("project_name"),
        r["countryname"].alias("countryname"),
        r["regionname"].alias("regionname"),
        r["status"].alias("status"),
        r["lendprojectcost"].alias("lendprojectcost"),
        r["totalamt"].alias("totalamt"),
        r["boardapprovaldate"].try_cast("timestamp").alias("boardapprovaldate"),
        r["closingdate"].try_cast("timestamp").alias("closingdate"),
        r["majorsector_percent"].alias("sectors"),
        r["mjtheme"].alias("themes"),
    )


def latest(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The current record of every project with a non-null id.

    Picks, per ``id``, the record of the latest ``dump_date``, then the largest
    ``line_no``, then the largest ``line_id``. ``keep`` lists extra columns of
    ``recs`` to carry (default: ``rec`` and ``line_no``).
    """
    keep = keep if keep is not None else ["rec"]
    order = ["dump_date", "line_no", "line_id"]
    best = F.max(F.struct(*[F.col(c) for c in order + keep])).alias("best")
    return (
        recs.withColumn("id", F.col("rec.id"))
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(best)
        .select("id", *[F.col(f"best.{c}").alias(c) for c in order + keep])
    )


def current_projects(lines: DataFrame, *fields: str) -> DataFrame:
    """The current record (``id, dump_date, line_no, line_id, rec``) of each project.

    What ``fields`` doesn't name is neither parsed nor shuffled.
    """
    return latest(records(lines, "id", *fields))


def costly(recs: DataFrame, threshold: int = COST_THRESHOLD) -> DataFrame:
    """Records whose ``lendprojectcost`` is at least ``threshold`` (nulls never)."""
    return recs.filter(F.col("rec.lendprojectcost") >= F.lit(threshold))


def costly_by_country(recs: DataFrame, threshold: int = COST_THRESHOLD) -> DataFrame:
    """Per country: records at or above ``threshold`` and the sum of their costs."""
    return (
        costly(recs, threshold)
        .groupBy(F.col("rec.countryname").alias("countryname"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("rec.lendprojectcost").cast("bigint").alias("cost_sum"),
        )
    )


def country_cost_stats(cur: DataFrame) -> DataFrame:
    """Per country over current projects: count, costed, sum, mean and max cost."""
    cost = F.col("rec.lendprojectcost")
    return cur.groupBy(F.col("rec.countryname").alias("countryname")).agg(
        F.count(F.lit(1)).alias("projects"),
        F.count(cost).alias("costed"),
        F.sum(cost).cast("bigint").alias("cost_sum"),
        (F.sum(cost) / F.count(cost)).cast("double").alias("cost_avg"),
        F.max(cost).alias("cost_max"),
    )


def region_status_counts(cur: DataFrame) -> DataFrame:
    """Per region and status over current projects: count and committed cost."""
    return cur.groupBy(
        F.col("rec.regionname").alias("regionname"), F.col("rec.status").alias("status")
    ).agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("rec.lendprojectcost"), F.lit(0)).cast("bigint").alias("cost_sum"),
    )


def approval_year_stats(cur: DataFrame) -> DataFrame:
    """Per approval fiscal year: projects, committed cost and closed projects."""
    return cur.groupBy(F.col("rec.approvalfy").cast("bigint").alias("approvalfy")).agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("rec.lendprojectcost"), F.lit(0)).cast("bigint").alias("cost_sum"),
        F.count(F.when(F.col("rec.status") == F.lit("Closed"), 1)).alias("closed"),
    )


def top_per_country(cur: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` costliest current projects of each country (ties by id)."""
    costed = cur.filter(
        F.col("rec.countryname").isNotNull() & F.col("rec.lendprojectcost").isNotNull()
    ).select(
        F.col("rec.countryname").alias("countryname"),
        "id",
        F.col("rec.lendprojectcost").alias("lendprojectcost"),
    )
    order = Window.partitionBy("countryname").orderBy(
        F.col("lendprojectcost").desc(), F.col("id").asc()
    )
    return (
        costed.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("countryname", "rank", "id", "lendprojectcost")
    )


def sector_cost_share(cur: DataFrame) -> DataFrame:
    """Each project's cost split over its major sectors by percentage, per sector.

    A contribution is ``cost * Percent / 100``. Costs and percentages are
    integers, so the products are summed exactly and divided once at the
    end: the result is the exact total, rounded once, whatever the order in
    which partitions are combined.
    """
    entries = cur.select(
        "id",
        F.coalesce(F.col("rec.lendprojectcost"), F.lit(0)).alias("cost"),
        F.explode("rec.majorsector_percent").alias("s"),
    ).filter(F.col("s.Name").isNotNull())
    product = F.coalesce(F.col("cost").cast("decimal(38,0)") * F.col("s.Percent"), F.lit(0).cast("decimal(38,0)"))
    per_project = entries.groupBy(F.col("s.Name").alias("sector"), "id").agg(F.sum(product).alias("weighted"))
    return per_project.groupBy("sector").agg(
        F.count(F.lit(1)).alias("projects"),
        (F.sum("weighted").cast("double") / F.lit(100.0)).alias("weighted_cost"),
    )


def theme_counts(cur: DataFrame) -> DataFrame:
    """Current projects listing each major theme (a theme counts once per project)."""
    themes = cur.select(F.explode(F.array_distinct("rec.mjtheme")).alias("theme")).filter(
        F.col("theme").isNotNull()
    )
    return themes.groupBy("theme").agg(F.count(F.lit(1)).alias("projects"))


def cost_quantiles(
    cur: DataFrame, qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``lendprojectcost`` (Greenwald-Khanna sketches)."""
    values = F.percentile_approx("rec.lendprojectcost", [float(q) for q in qs], accuracy)
    return (
        cur.filter(F.col("rec.lendprojectcost").isNotNull())
        .agg(values.alias("v"))
        .select(
            F.explode(
                F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("cost"))
            ).alias("z")
        )
        .select(F.col("z.q").alias("q"), F.col("z.cost").cast("bigint").alias("cost"))
    )


def docs_flat(cur: DataFrame) -> DataFrame:
    """One row per entry of each current project's document list."""
    return cur.select("id", F.posexplode("rec.projectdocs").alias("pos", "d")).select(
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.col("d.DocType").alias("doc_type"),
        F.try_to_date(F.col("d.DocDate"), "d-MMM-yyyy").alias("doc_date"),
        F.col("d.EntityID").alias("entity_id"),
    )


def _json_text(c: Column) -> Column:
    """A scalar as compact JSON text (strings quoted), null for null."""
    return F.when(c.isNotNull(), F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1))


CHANGE_FIELDS = ("status", "countryname", "lendprojectcost", "totalamt", "closingdate")


def changes(recs: DataFrame, fields: tuple[str, ...] = CHANGE_FIELDS) -> DataFrame:
    """Field changes of each project between consecutive dumps it appears in."""
    per_dump = (
        recs.withColumn("id", F.col("rec.id"))
        .filter(F.col("id").isNotNull())
        .groupBy("id", "dump_date")
        .agg(F.max(F.struct("line_no", "line_id", *[F.col(f"rec.{f}").alias(f) for f in fields])).alias("r"))
    )
    w = Window.partitionBy("id").orderBy("dump_date")
    with_prev = per_dump.select(
        "id",
        "dump_date",
        F.row_number().over(w).alias("k"),
        *[F.col(f"r.{f}").alias(f"new_{f}") for f in fields],
        *[F.lag(F.col(f"r.{f}")).over(w).alias(f"old_{f}") for f in fields],
    )
    values = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                _json_text(F.col(f"old_{f}")).alias("old_value"),
                _json_text(F.col(f"new_{f}")).alias("new_value"),
            )
            for f in fields
        ]
    )
    return (
        with_prev.filter(F.col("k") > 1)
        .select("id", "dump_date", F.explode(values).alias("c"))
        .filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select("id", "dump_date", "c.field", "c.old_value", "c.new_value")
    )


def status_transitions(recs: DataFrame) -> DataFrame:
    """How often projects move from one status to another between consecutive dumps.

    Built on :func:`changes`: ``old_status, new_status`` (null where absent),
    ``transitions`` (dump-to-dump changes) and ``projects`` (distinct ids).
    """
    moves = changes(recs, ("status",)).select(
        "id",
        F.get_json_object(F.concat(F.lit("["), F.col("old_value"), F.lit("]")), "$[0]").alias("old_status"),
        F.get_json_object(F.concat(F.lit("["), F.col("new_value"), F.lit("]")), "$[0]").alias("new_status"),
    )
    per_project = moves.groupBy("old_status", "new_status", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_project.groupBy("old_status", "new_status").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("projects")
    )


def per_dump(recs: DataFrame) -> DataFrame:
    """What each dump says of a project: ``id, dump_date, status, lendprojectcost`` of its last record there."""
    last = F.max(F.struct("line_no", "line_id", F.col("rec.status").alias("status"), F.col("rec.lendprojectcost").alias("lendprojectcost")))
    named = recs.withColumn("id", F.col("rec.id")).filter(F.col("id").isNotNull() & F.col("dump_date").isNotNull())
    return named.groupBy("id", "dump_date").agg(last.alias("r")).select("id", "dump_date", "r.status", "r.lendprojectcost")


def applied_history(before: DataFrame | None, dump: DataFrame) -> DataFrame:
    """The versions of all projects that are open before or after a dump, and those that it ends.

    ``dump`` has the rows of :func:`per_dump` for one date. A project whose
    status or cost differs from its open version gets a new one and the old one
    ends; otherwise the open version counts one more dump. ``open`` is 1 for open
    versions and 0 for ended ones.
    """
    version = "valid_from date, valid_to date, status string, lendprojectcost bigint, dumps bigint"
    now = dump.select("id", F.col("dump_date").alias("at"), F.col("status").alias("new_status"), F.col("lendprojectcost").alias("new_cost"))
    if before is None:
        both = now.select("*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in version.split(", ")])
    else:
        both = before.filter("open = 1").drop("open").join(now, "id", "full_outer")
    kept = F.struct("valid_from", "valid_to", "status", "lendprojectcost", "dumps")
    more = F.struct("valid_from", "valid_to", "status", "lendprojectcost", (F.col("dumps") + 1).alias("dumps"))
    ended = F.struct("valid_from", F.col("at").alias("valid_to"), "status", "lendprojectcost", "dumps")
    none = F.lit(None).cast("date")
    new = F.struct(F.col("at").alias("valid_from"), none.alias("valid_to"), F.col("new_status").alias("status"), F.col("new_cost").alias("lendprojectcost"), F.lit(1).cast("bigint").alias("dumps"))
    same = F.col("status").eqNullSafe(F.col("new_status")) & F.col("lendprojectcost").eqNullSafe(F.col("new_cost"))
    kind = f"array<struct<{version.replace(' ', ': ').replace(',:', ',')}>>"
    versions = (
        F.when(F.col("at").isNull(), F.array(kept).cast(kind))
        .when(F.col("valid_from").isNull(), F.array(new).cast(kind))
        .when(same, F.array(more).cast(kind))
        .otherwise(F.array(ended.cast(kind[6:-1]), new.cast(kind[6:-1])))
    )
    return both.select("id", F.inline(versions)).withColumn("open", F.col("valid_to").isNull().cast("int"))


def portfolio_over_time(recs: DataFrame) -> DataFrame:
    """Projects and their cost per status after each dump: ``dump_date, status, projects, cost_sum``.

    A project counts by its last record up to that dump. Each record moves it
    from one status to another, so the totals are running sums of these moves.
    """
    in_order = Window.partitionBy("id").orderBy("dump_date")
    here = F.struct("status", F.coalesce("lendprojectcost", F.lit(0)).alias("cost"))
    moves = per_dump(recs).select("dump_date", here.alias("now"), F.lag(here).over(in_order).alias("was"))
    enter = F.struct(F.col("now.status").alias("status"), F.lit(1).alias("projects"), F.col("now.cost").alias("cost"))
    leave = F.struct(F.col("was.status").alias("status"), F.lit(-1).alias("projects"), (-F.col("was.cost")).alias("cost"))
    both = F.when(F.col("was").isNull(), F.array(enter)).otherwise(F.array(enter, leave))
    net = moves.select("dump_date", F.inline(both)).groupBy("dump_date", "status").agg(F.sum("projects").alias("p"), F.sum("cost").alias("c"))
    # from here on there is one row for each dump and status at most
    by_status = Window.partitionBy("status").orderBy("dump_date")
    totals = net.select(
        "status",
        "dump_date",
        F.lead("dump_date").over(by_status).alias("until"),
        F.sum("p").over(by_status).alias("projects"),
        F.sum("c").over(by_status).alias("cost_sum"),
        F.collect_set("dump_date").over(Window.partitionBy()).alias("dates"),
    )
    held = F.filter("dates", lambda d: (d >= F.col("dump_date")) & (F.col("until").isNull() | (d < F.col("until"))))
    return totals.filter("projects > 0").select(
        F.explode(held).alias("dump_date"), "status", F.col("projects").cast("bigint").alias("projects"), F.col("cost_sum").cast("bigint").alias("cost_sum")
    )


def project_items(cur: DataFrame) -> DataFrame:
    """``items`` of each current project: its sectors and themes, each once."""
    sectors = F.transform(F.filter("rec.majorsector_percent", lambda s: s["Name"].isNotNull()), lambda s: F.concat(F.lit("sector: "), s["Name"]))
    themes = F.transform(F.filter("rec.mjtheme", lambda t: t.isNotNull()), lambda t: F.concat(F.lit("theme: "), t))
    none = F.array().cast("array<string>")
    return cur.select(F.array_distinct(F.concat(F.coalesce(sectors, none), F.coalesce(themes, none))).alias("items"))


def frequent_patterns(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sets of two or more items that at least ``share`` of all rows hold together: ``items, projects, lift``.

    ``lift`` compares a set's share with what it would be if its items had nothing
    to do with each other. FP-growth finds the sets; it deals its trees out by item.
    """
    total = items.count()
    empty = "items array<string>, projects bigint, lift double"
    if not total:
        return items.sparkSession.createDataFrame([], empty)
    least = -(-total * round(share * 10**9) // 10**9)
    found = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.5) / total).fit(items).freqItemsets
    found = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("projects"))
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("projects").alias("own"))
    sets = found.filter(F.size("items") > 1)
    owns = sets.select("items", "projects", F.explode("items").alias("item")).join(single, "item")
    # shares are multiplied in the order of the items
    by_set = owns.groupBy("items", "projects").agg(F.array_sort(F.collect_list(F.struct("item", "own"))).alias("parts"))
    chance = F.aggregate("parts", F.lit(1.0), lambda x, part: x * part["own"] / F.lit(float(total)))
    return by_set.select("items", "projects", (F.col("projects") / F.lit(float(total)) / chance).alias("lift"))


@F.pandas_udf(T.StringType())
def _country_norm(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v).strip().lower())


def country_name_variants(recs: DataFrame) -> DataFrame:
    """Raw spellings of ``countryname`` grouped by their normalised form.

    Spellings are counted first; only the distinct spellings reach the Python
    normaliser (NFC, trimmed, fully lower-cased).
    """
    spellings = (
        recs.select(F.col("rec.countryname").alias("variant"))
        .filter(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("norm_name", _country_norm("variant"))
    )
    return spellings.select(
        "variant",
        "norm_name",
        "records",
        F.count(F.lit(1)).over(Window.partitionBy("norm_name")).alias("spellings"),
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Per top-level field: records with it, non-null values and distinct values.

    ``distinct_values`` counts distinct non-null values when all of them are
    scalars (numbers compared by value, strings exactly), else null.
    """
    fields = (
        lines.select(F.explode(object_fields("value")).alias("field", "v"))
        .select(
            "field",
            F.expr("is_variant_null(v)").alias("is_null"),
            F.expr("schema_of_variant(v)").alias("kind"),
            F.col("v"),
        )
    )
    kind = F.col("kind")
    is_number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    scalar = kind.isin("STRING", "BOOLEAN") | is_number
    # numbers are equal by value: 1, 1.0 and 1e0 are one; doubles in the range of decimals are written as those
    text = F.col("v").cast("string")
    as_decimal = F.when(F.abs(F.col("v").cast("double")) < 1e18, text.try_cast("decimal(38,18)").cast("string"))
    exact = F.when(kind == "DOUBLE", F.coalesce(F.when(as_decimal.cast("double") == F.col("v").cast("double"), as_decimal), text)).otherwise(text)
    number = F.regexp_replace(F.regexp_replace(exact, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    canon = (
        F.when(F.col("is_null"), F.lit(None).cast("string"))
        .when(is_number, F.concat(F.lit("n:"), number))
        .when(kind == "BOOLEAN", F.concat(F.lit("b:"), F.col("v").cast("string")))
        .when(kind == "STRING", F.concat(F.lit("s:"), F.col("v").cast("string")))
    )
    return (
        fields.withColumn("canon", canon)
        .withColumn("scalar", F.col("is_null") | scalar)
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("present"),
            F.count(F.when(~F.col("is_null"), 1)).alias("non_null"),
            F.bool_and("scalar").alias("all_scalar"),
            F.countDistinct("canon").alias("distinct_values"),
        )
        .select(
            "field",
            "present",
            "non_null",
            F.when(F.col("all_scalar"), F.col("distinct_values")).alias("distinct_values"),
        )
    )


def file_summary(table: DataFrame) -> DataFrame:
    """Per file of explored JSON Lines: records, corrupt ones, distinct countries and costly records.

    ``table`` has an inferred schema, so a field that no record has is missing;
    it counts as null everywhere.
    """
    country = F.col("countryname") if "countryname" in table.columns else F.lit(None)
    cost = F.col("lendprojectcost").try_cast("bigint") if "lendprojectcost" in table.columns else F.lit(None)
    # distinct countries are counted over (file, country) groups, which stay small
    groups = table.groupBy(F.col("_file").alias("file"), country.cast("string").alias("country")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(CORRUPT).alias("corrupt"),
        F.count(F.when(cost >= F.lit(COST_THRESHOLD), 1)).alias("costly"),
    )
    sums = {name: F.sum(name).cast("bigint").alias(name) for name in ("records", "corrupt", "costly")}
    return groups.groupBy("file").agg(
        sums["records"], sums["corrupt"], F.count("country").alias("countries"), sums["costly"]
    )


def schema_rows(schema: T.StructType) -> list[tuple[str, str, bool]]:
    """Every field of ``schema`` at any depth as ``(path, type, nullable)``.

    Paths join names with ``.``; array elements add the step ``element``.
    """
    out: list[tuple[str, str, bool]] = []

    def kind(dt: T.DataType) -> str:
        if isinstance(dt, T.StructType):
            return "struct"
        if isinstance(dt, T.ArrayType):
            return "array"
        if isinstance(dt, T.MapType):
            return "map"
        return dt.simpleString()

    def walk(dt: T.DataType, path: str, nullable: bool) -> None:
        out.append((path, kind(dt), nullable))
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, f"{path}.{f.name}", f.nullable)
        elif isinstance(dt, T.ArrayType):
            walk(dt.elementType, f"{path}.element", dt.containsNull)

    for f in schema.fields:
        walk(f.dataType, f.name, f.nullable)
    return out


__all__ = [
    "PROJECT_SCHEMA",
    "TYPED_COLUMNS",
    "approval_year_stats",
    "changes",
    "cost_quantiles",
    "costly",
    "costly_by_country",
    "country_cost_stats",
    "country_name_variants",
    "current_projects",
    "docs_flat",
    "dump_date",
    "field_profile",
    "latest",
    "parse_lines",
    "quarantine",
    "records",
    "region_status_counts",
    "schema_rows",
    "sector_cost_share",
    "theme_counts",
    "top_per_country",
    "typed",
]
