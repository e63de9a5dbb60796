"""Passenger CSV lines: data-line filtering, per-line layout, typing and features.

Files are read as plain lines (a header may repeat anywhere and the layout
is chosen per line), so parsing happens here rather than in a CSV reader:
split the line into fields, choose the 12-field (labelled) or 11-field
layout by the field count, then read each field. All of it is JVM-side
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parse import (
    csv_fields,
    is_integer_text,
    is_number_text,
    parse_double,
    parse_int,
    starts_with_digit,
    strict_int,
)

# Field names of a labelled (12-field) line, in file order.
LABELLED = [
    "passengerId",
    "survived",
    "pclass",
    "name",
    "sex",
    "age",
    "sibSp",
    "parch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
]
# An unlabelled line has the same fields without ``survived``.
UNLABELLED = [f for f in LABELLED if f != "survived"]

# The seven model features, in vector order.
FEATURES = ["pclass", "sex", "age", "sibSp", "parch", "ticket", "fare"]

# An empty age is read as this value before parsing.
AGE_FILL = "40"

TRAIN_FOLDER = "passengers/train/"
TEST_FOLDER = "passengers/test/"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are non-empty and start with a decimal digit."""
    return lines.filter(starts_with_digit("value"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (the CSV fields) and ``width`` (their number)."""
    return lines.withColumn("fields", csv_fields("value")).withColumn(
        "width", F.size("fields").cast("int")
    )


def raw(name: str) -> Column:
    """The raw text of field ``name`` under the line's own layout (null if absent)."""
    w = F.col("width")
    f = F.col("fields")
    if name == "survived":
        return F.when(w == 12, f[1])
    return F.when(w == 12, f[LABELLED.index(name)]).when(w == 11, f[UNLABELLED.index(name)])


def usable_width() -> Column:
    return F.col("width").isin(11, 12)


def in_folder(folder: str) -> Column:
    return F.col("path").contains(folder)


def features(df: DataFrame) -> DataFrame:
    """Adds the seven feature columns and ``label``, read from the raw fields."""
    age = raw("age")
    return df.select(
        "*",
        parse_double(raw("survived")).alias("label_raw"),
        parse_double(raw("pclass")).alias("pclass"),
        F.when(raw("sex") == F.lit("male"), 1.0).otherwise(0.0).alias("sex"),
        parse_double(F.when(age == F.lit(""), F.lit(AGE_FILL)).otherwise(age)).alias("age"),
        parse_double(raw("sibSp")).alias("sibSp"),
        parse_double(raw("parch")).alias("parch"),
        parse_double(raw("ticket")).alias("ticket"),
        parse_double(raw("fare")).alias("fare"),
    ).withColumn("label", F.when(F.col("width") == 12, F.col("label_raw"))).drop("label_raw")


def typed(df: DataFrame) -> DataFrame:
    """Adds the typed passenger record columns (``*_t`` free names, see :data:`LABELLED`)."""
    age = raw("age")
    return df.select(
        "*",
        strict_int(raw("passengerId"), "passengerId").alias("t_passengerId"),
        parse_int(raw("survived"), None).alias("t_survived"),
        parse_int(raw("pclass")).alias("t_pclass"),
        F.replace(raw("name"), F.lit('"'), F.lit("")).alias("t_name"),
        raw("sex").alias("t_sex"),
        parse_double(F.when(age == F.lit(""), F.lit(AGE_FILL)).otherwise(age)).alias("t_age"),
        parse_int(raw("sibSp")).alias("t_sibSp"),
        parse_int(raw("parch")).alias("t_parch"),
        raw("ticket").alias("t_ticket"),
        parse_double(raw("fare")).alias("t_fare"),
        raw("cabin").alias("t_cabin"),
        raw("embarked").alias("t_embarked"),
    )


def records(lines: DataFrame) -> DataFrame:
    """Typed passenger records of the usable data lines (11 or 12 fields).

    Columns: ``line_id, path, is_train`` and the fields of :data:`LABELLED`.
    A passengerId that is not an integer fails the query.
    """
    usable = with_fields(data_lines(lines)).filter(usable_width())
    return typed(usable).select(
        "line_id",
        "path",
        in_folder(TRAIN_FOLDER).alias("is_train"),
        *[F.col(f"t_{c}").alias(c) for c in LABELLED],
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be used, with ``reason``.

    ``width``: neither 11 nor 12 fields; ``unlabelled_training``: an 11-field
    line among training files; ``bad_id``: the first field is not a 32-bit
    integer.
    """
    d = with_fields(data_lines(lines))
    reason = (
        F.when(~usable_width(), F.lit("width"))
        .when((F.col("width") == 11) & in_folder(TRAIN_FOLDER), F.lit("unlabelled_training"))
        .when(~is_integer_text(F.col("fields")[0]), F.lit("bad_id"))
    )
    return (
        d.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "path", "line_no", "value", "reason")
    )


def parse_report(lines: DataFrame) -> DataFrame:
    """Per numeric field: values that parse, are empty, or are unreadable."""
    usable = with_fields(data_lines(lines)).filter(usable_width())
    names = ["survived", "pclass", "age", "sibSp", "parch", "ticket", "fare"]
    cells = usable.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("field"), raw(n).alias("text")) for n in names])).alias("c")
    ).filter(F.col("c.text").isNotNull())
    text = F.col("c.text")
    return cells.groupBy(F.col("c.field").alias("field")).agg(
        F.count(F.when(is_number_text(text), 1)).alias("parsed"),
        F.count(F.when(text == F.lit(""), 1)).alias("empty"),
        F.count(F.when(~is_number_text(text) & (text != F.lit("")), 1)).alias("unreadable"),
    )


def duplicate_ids(lines: DataFrame) -> DataFrame:
    """Passenger ids found on two or more data lines: ``lines, texts, paths``."""
    d = with_fields(data_lines(lines)).select(
        parse_int(F.col("fields")[0], None).alias("passengerId"), "path", "value"
    ).filter(F.col("passengerId").isNotNull())
    # a passenger's texts and files are few, as its lines are
    per_text = d.groupBy("passengerId", "value").agg(F.count(F.lit(1)).alias("n"), F.collect_set("path").alias("files"))
    paths = F.array_sort(F.array_distinct(F.flatten(F.collect_list("files")))).alias("paths")
    return (
        per_text.groupBy("passengerId")
        .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("texts"), paths)
        .filter(F.col("lines") >= 2)
    )


def first_per_id(df: DataFrame, id_col: str = "passengerId") -> DataFrame:
    """Keep, per ``id_col``, the row with the smallest ``line_id``."""
    others = [c for c in df.columns if c not in (id_col, "line_id")]
    return (
        df.groupBy(id_col)
        .agg(F.min(F.struct("line_id", *others)).alias("r"))
        .select(id_col, "r.*")
    )


def survival_rate(lines: DataFrame) -> DataFrame:
    """Survival rate of labelled training passengers per class and sex."""
    d = with_fields(data_lines(lines)).filter(in_folder(TRAIN_FOLDER) & (F.col("width") == 12))
    d = d.filter(raw("survived").isin("0", "1")).select(
        "line_id",
        parse_int(raw("passengerId"), None).alias("passengerId"),
        parse_int(raw("pclass")).alias("pclass"),
        raw("sex").alias("sex"),
        raw("survived").cast("int").alias("survived"),
    )
    once = first_per_id(d)
    return once.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum("survived").cast("bigint").alias("survivors"),
        (F.sum("survived") / F.count(F.lit(1))).cast("double").alias("rate"),
    )


def once_per_id(lines: DataFrame) -> DataFrame:
    """The first usable line (smallest line id) of each passenger: ``passengerId, line_id, path, fields, width``.

    Lines without a 32-bit integer as id are left out.
    """
    usable = with_fields(data_lines(lines)).filter(usable_width())
    named = usable.select(parse_int(raw("passengerId"), None).alias("passengerId"), "line_id", "path", "fields", "width")
    return first_per_id(named.filter(F.col("passengerId").isNotNull()))


def _finite(number: Column) -> Column:
    """``number``, or null if it is NaN or infinite."""
    return F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` for each ``group``: ``group, median``.

    Equal values are counted first, so that only different ones are put in
    order; the median is the middle value or the mean of the two middle ones.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    upward = Window.partitionBy(group).orderBy(value)
    last = F.sum("n").over(upward)
    total = F.sum("n").over(Window.partitionBy(group))
    placed = counts.select(group, value, (last - F.col("n") + 1).alias("first"), last.alias("last"), total.alias("total"))
    low, high = F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2")
    middle = placed.filter((F.col("last") >= low) & (F.col("first") <= high))  # one or two values
    return middle.groupBy(group).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def fare_outliers(lines: DataFrame, factor: float = 5.0) -> DataFrame:
    """Passengers whose fare is more than ``factor`` times the median fare of their class.

    Each passenger counts once; those without a readable class or fare are left out.
    """
    fares = once_per_id(lines).select(
        "passengerId",
        "line_id",
        parse_int(raw("pclass"), None).alias("pclass"),
        _finite(parse_double(raw("fare"), None)).alias("fare"),
    ).filter(F.col("pclass").isNotNull() & F.col("fare").isNotNull())
    medians = group_medians(fares, "pclass", "fare").withColumnRenamed("median", "class_median")
    return fares.join(medians, "pclass").filter(F.col("fare") > F.lit(factor) * F.col("class_median")).select(
        "passengerId", "line_id", "pclass", "fare", "class_median"
    )


def largest_gaps(df: DataFrame, group: str, value: str, first: str) -> DataFrame:
    """How far two samples of each ``group`` lie apart: ``group, n_first, n_second, distance``.

    ``first`` tells which sample a row belongs to. ``distance`` is the largest
    difference, over all numbers, between the shares of either sample's values up
    to that number (Kolmogorov and Smirnov); null if a sample is empty. Equal
    values are counted first. Running totals are taken within spans of values of
    about equal size, on top of the totals of the spans before, so that no task
    holds all values of a group.
    """
    counts = df.groupBy(group, value).agg(F.count(F.when(F.col(first), 1)).alias("a"), F.count(F.when(~F.col(first), 1)).alias("b"))
    cuts = df.groupBy(group).agg(F.percentile_approx(value, [i / 64 for i in range(1, 64)], 1000).alias("cuts"))
    spans = counts.join(cuts, group).withColumn("span", F.size(F.filter("cuts", lambda cut: cut < F.col(value)))).drop("cuts")
    inside = Window.partitionBy(group, "span").orderBy(value)
    upto = spans.select(group, "span", F.sum("a").over(inside).alias("a"), F.sum("b").over(inside).alias("b"))
    sums = spans.groupBy(group, "span").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    earlier = Window.partitionBy(group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(group)
    before = sums.select(
        group,
        "span",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"],
        *[F.sum(c).over(every).alias(f"{c}_all") for c in "ab"],
    )
    share = {c: (F.col(c) + F.col(f"{c}_before")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in "ab"}
    return upto.join(before, [group, "span"]).groupBy(group).agg(
        F.max("a_all").alias("n_first"), F.max("b_all").alias("n_second"), F.max(F.abs(share["a"] - share["b"])).alias("distance")
    )


def feature_drift(lines: DataFrame) -> DataFrame:
    """Per feature, how far passengers to be scored lie from those of the training files: ``feature, n_train, n_test, distance``.

    Within each folder a passenger counts once, by its line with the smallest id.
    Values that are no finite number are left out.
    """
    usable = features(with_fields(data_lines(lines)).filter(usable_width()))
    named = usable.select(in_folder(TRAIN_FOLDER).alias("is_train"), parse_int(raw("passengerId"), None).alias("id"), "line_id", *FEATURES)
    named = named.filter(F.col("id").isNotNull()).withColumn("passenger", F.struct("is_train", "id"))
    once = first_per_id(named, "passenger")
    cells = once.select("is_train", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("number")) for f in FEATURES])))
    cells = cells.withColumn("number", _finite(F.col("number"))).filter(F.col("number").isNotNull())
    gaps = largest_gaps(cells, "feature", "number", "is_train")
    every = lines.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return every.join(gaps, "feature", "left").select(
        "feature", F.coalesce("n_first", F.lit(0)).alias("n_train"), F.coalesce("n_second", F.lit(0)).alias("n_test"), "distance"
    )


def curated(lines: DataFrame) -> DataFrame:
    """One curated row for each passenger, ready for training.

    A missing or unreadable age becomes the mean of all readable ones (40 if
    there are none), sex is 1 for male in any case, and the port of embarkation
    is its place among all ports in code point order. ``label`` is null unless
    the passenger's label is 0 or 1.
    """
    once = once_per_id(lines).select(
        "passengerId",
        in_folder(TRAIN_FOLDER).alias("is_train"),
        F.when(raw("survived").isin("0", "1"), raw("survived").cast("int")).alias("label"),
        parse_double(raw("pclass")).alias("pclass"),
        F.when(F.lower(raw("sex")) == F.lit("male"), 1).otherwise(0).alias("sex"),
        _finite(parse_double(raw("age"), None)).alias("known_age"),
        parse_double(raw("sibSp")).alias("sibSp"),
        parse_double(raw("parch")).alias("parch"),
        parse_double(raw("fare")).alias("fare"),
        raw("embarked").alias("port"),
    )
    mean_age = once.agg(F.avg("known_age")).first()[0]
    # one row for each port
    ports = once.select("port").distinct().select("port", (F.row_number().over(Window.orderBy("port")) - 1).alias("embarked"))
    age = F.coalesce("known_age", F.lit(float(AGE_FILL) if mean_age is None else mean_age)).alias("age")
    return once.join(ports, "port").select(
        "passengerId", "is_train", "label", "pclass", "sex", age, "sibSp", "parch", "fare", "embarked"
    )


def record_text(df: DataFrame, keys: list[str]) -> Column:
    """``Map(k -> v, ...)`` text of typed record columns ``keys``, in that order.

    Integers print in decimal, doubles in their shortest round-trip form with
    at least one fraction digit, text unquoted.
    """
    parts = []
    for k in keys:
        value = F.coalesce(F.col(k).cast("string"), F.lit("null"))
        parts.append(F.concat(F.lit(f"{k} -> "), value))
    return F.concat(F.lit("Map("), F.concat_ws(", ", *parts), F.lit(")"))


def merge_predictions(records_df: DataFrame, predictions: DataFrame, order: str | None = None) -> DataFrame:
    """Replace ``survived`` of each record with the prediction of its passengerId.

    ``predictions`` has ``passengerId, prediction`` (and ``order`` if given).
    It is reduced to one row per id first: the row with the largest ``order``,
    or, without an order, the query fails on an id predicted twice. The
    lookup is a left join, so no record is lost or repeated; the record's own
    label is kept as ``old_survived``.
    """
    if order is not None:
        one = predictions.groupBy("passengerId").agg(
            F.max_by("prediction", order).alias("prediction")
        )
    else:
        one = predictions.groupBy("passengerId").agg(
            F.count(F.lit(1)).alias("k"), F.first("prediction").alias("prediction")
        ).select(
            "passengerId",
            F.when(F.col("k") == 1, F.col("prediction"))
            .otherwise(F.raise_error(F.concat(F.lit("two predictions for passengerId "), F.col("passengerId").cast("string"))))
            .alias("prediction"),
        )
    return (
        records_df.withColumnRenamed("survived", "old_survived")
        .join(one, "passengerId", "left")
        .withColumn("survived", F.col("prediction").cast("int"))
        .drop("prediction")
    )
