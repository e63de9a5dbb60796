"""JSON Lines held as rows of text.

Two ways in: :func:`infer_json` infers the schema from every line and keeps
malformed lines as corrupt records, and :func:`parse_object` / :func:`object_fields`
parse each line against a fixed schema with ``from_json`` (no inference pass).
A line is a record if it is exactly one JSON object; arrays, several objects and
objects with other text around them are malformed in both. Strings must use
double quotes; single-quoted lines count as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Strict JSON: no single-quoted strings, no NaN or Infinity tokens.
STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True for an empty line or one of only white space."""
    return F.coalesce(_col(text).rlike(r"(?U)^\s*$"), F.lit(True))


def parse_object(text: Column | str, schema: str) -> Column:
    """A one-element array of what a line holds: an array of its objects, parsed against ``schema``.

    The line is read as the inside of a JSON array, so that text after an
    object, a second object or a nested array all show. Explode the result and
    pass it to :func:`single_object`; the line is then parsed only once.
    """
    framed = F.concat(F.lit("["), _col(text), F.lit("]"))
    return F.array(F.from_json(framed, f"array<struct<{schema}>>", STRICT))


def single_object(parsed: Column) -> Column:
    """The object of a line that is exactly one JSON object, else null."""
    return F.when(F.size(parsed) == 1, parsed[0])


def object_fields(text: Column | str) -> Column:
    """The top-level fields of a JSON object line as ``MAP<STRING, VARIANT>``.

    Null when the line is not a JSON object.
    """
    return F.from_json(_col(text), "map<string,variant>", STRICT)


def _inferred(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``spark.read.json`` over a column of texts named ``value``.

    Inference and parsing both run in the JVM over the distributed column; a
    session without JVM access lands the lines as text files first.
    """
    try:
        encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        dataset = getattr(texts._jdf, "as")(encoder)
        reader = spark._jsparkSession.read()
        for key, value in STRICT.items():
            reader = reader.option(key, value)
        return DataFrame(reader.json(dataset), spark)
    except (AttributeError, TypeError):
        from quarry.session import fresh_dir

        landing = fresh_dir(spark, "json_lines")
        texts.write.text(landing)
        return spark.read.options(**STRICT).json(landing)


def infer_json(spark: SparkSession, lines: DataFrame, column: str = "value", schema: T.StructType | None = None) -> DataFrame:
    """Read a column of JSON lines with an inferred schema; other columns of ``lines`` stay in front.

    Blank lines are skipped; a line that is not a single JSON object becomes a
    record whose fields are all null, with the text in ``_corrupt_record``. The
    schema is inferred from the objects alone, unless it is given.
    """
    others = [c for c in lines.columns if c != column]
    anything = f"`{CORRUPT}` string"  # no field is looked at yet
    found = lines.select("*", F.explode(parse_object(column, anything)).alias("_parsed")).filter(~is_blank(column))
    checked = found.withColumn("_is_object", single_object(F.col("_parsed")).isNotNull())
    if schema is None:
        schema = _inferred(spark, checked.filter("_is_object").select(F.col(column).alias("value"))).schema
    fields = [f for f in schema.fields if f.name != CORRUPT]
    text = F.when(F.col("_is_object"), F.col(column))
    record = F.from_json(text, T.StructType(fields), STRICT) if fields else F.lit(None)
    # an array of one record, so that each line is parsed once for all fields
    records = checked.select(
        *others, F.when(~F.col("_is_object"), F.col(column)).alias(CORRUPT), F.explode(F.array(record)).alias("_record")
    )
    return records.select(*others, CORRUPT, *[F.col("_record").getField(f.name).alias(f.name) for f in fields])
