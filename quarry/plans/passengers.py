"""Jobs over passenger CSV files: cleaning, typing, the survival forest and exports.

The input is a table of raw lines (``line_id, path, line_no, value``) from
files under ``passengers/train/`` (labelled) and ``passengers/test/`` (to be
scored). Trained forests are saved below the session's shared folder and
reused by every job that scores with the same input and settings.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import forest as Forest
from quarry.functions.parse import is_integer_text, strict_int
from quarry.operators import passengers as P
from quarry.session import files_state, job_dir, path_exists
from quarry.sinks.text import write_lines
from quarry.sources.files import text_scan
from quarry.sources.landing import few_listing_tasks, read_line_files
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs as S
from quarry.streaming.batch_log import write_batch
from quarry.streaming.merged_table import MergedTable

PASSENGER_TABLE = "passenger_lines"

# Keys of an exported record, in order (scored records also carry ``survived``).
TEST_RECORD_KEYS = list(P.LABELLED)
TRAIN_RECORD_KEYS = [k for k in P.LABELLED if k != "survived"]


def passenger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PASSENGER_TABLE)


def _input_digest(spark: SparkSession, tables_dir: str, *extra: str) -> str:
    path = table_path(tables_dir, PASSENGER_TABLE)
    return hashlib.sha1("|".join([path, files_state(spark, path), *extra]).encode()).hexdigest()[:16]


def passenger_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines only: non-empty and starting with a decimal digit."""
    return P.data_lines(passenger_lines(spark, tables_dir)).select("line_id", "path", "value")


def passenger_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line's CSV fields and their number."""
    d = P.with_fields(P.data_lines(passenger_lines(spark, tables_dir)))
    return d.select("line_id", "width", "fields")


def passenger_bad_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write unusable data lines, with the reason, to their own table."""
    out = output or job_dir(spark, "passenger_bad_lines", _input_digest(spark, tables_dir))
    P.bad_lines(passenger_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def passenger_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed passenger records of both folders; other widths are set aside.

    Lines of neither 11 nor 12 fields go to ``set_aside/`` below ``output``
    with their line id; a passengerId that is not an integer fails the job.
    """
    out = output or job_dir(spark, "passenger_ingest", _input_digest(spark, tables_dir))
    lines = passenger_lines(spark, tables_dir)
    _set_aside(lines, out)
    return P.records(lines).drop("path")


def _set_aside(lines: DataFrame, output: str) -> None:
    """Write data lines of neither 11 nor 12 fields to ``set_aside/`` below ``output``."""
    aside = P.with_fields(P.data_lines(lines)).filter(~P.usable_width())
    aside.select("line_id", "path", "line_no", "value", "width").write.mode("overwrite").parquet(f"{output}/set_aside")


def passenger_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label and seven features of every usable data line."""
    d = P.with_fields(P.data_lines(passenger_lines(spark, tables_dir))).filter(P.usable_width())
    return P.features(d).select(
        "line_id",
        P.in_folder(P.TRAIN_FOLDER).alias("is_train"),
        _strict_id(P.raw("passengerId")),
        "label",
        *P.FEATURES,
    )


def _strict_id(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return strict_int(c, "passengerId").alias("passengerId")


def passenger_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric field: parsed, empty and unreadable values."""
    return P.parse_report(passenger_lines(spark, tables_dir))


def passenger_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger ids on two or more data lines."""
    return P.duplicate_ids(passenger_lines(spark, tables_dir))


def survival_rate_by_class_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival rate of labelled training passengers per class and sex."""
    return P.survival_rate(passenger_lines(spark, tables_dir))


def merge_predictions(spark: SparkSession, tables_dir: str, predictions: DataFrame) -> DataFrame:
    """Records to score with ``survived`` replaced by ``predictions`` (by passengerId).

    ``predictions`` has ``passengerId, prediction``, one row per id. Returns
    ``line_id, passengerId, old_survived, survived`` for every record line.
    """
    recs = P.records(passenger_lines(spark, tables_dir)).filter(P.in_folder(P.TEST_FOLDER))
    merged = P.merge_predictions(recs.select("line_id", "passengerId", "survived"), predictions)
    return merged.select("line_id", "passengerId", "old_survived", "survived")


# --- the survival forest -------------------------------------------------------


def _usable_lines(lines: DataFrame) -> DataFrame:
    """Lines of 11 or 12 fields with label, features and the raw passengerId text."""
    d = P.with_fields(P.data_lines(lines)).filter(P.usable_width())
    return P.features(d).withColumn("passengerId", P.raw("passengerId"))


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _usable_lines(passenger_lines(spark, tables_dir))


def _labelled(rows: DataFrame) -> DataFrame:
    """``label`` (0 if it can't be read) and features of lines with 12 fields."""
    return rows.filter(F.col("width") == 12).select(F.coalesce("label", F.lit(0.0)).alias("label"), *P.FEATURES)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training lines with ``label`` (unreadable gives 0) and features."""
    return _labelled(_usable(spark, tables_dir).filter(P.in_folder(P.TRAIN_FOLDER)))


def scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per passengerId among test lines: its first line's features."""
    rows = _usable(spark, tables_dir).filter(P.in_folder(P.TEST_FOLDER))
    rows = rows.select("line_id", _strict_id("passengerId"), *P.FEATURES)
    return P.first_per_id(rows).drop("line_id")


def forest_path(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings, name: str = "all"
) -> str:
    """Folder of the forest trained on ``tables_dir`` with ``settings``."""
    return job_dir(spark, "forest", _input_digest(spark, tables_dir, settings.key(), name))


def forest_model(
    spark: SparkSession,
    tables_dir: str,
    settings: Forest.ForestSettings = Forest.ForestSettings(),
    training: DataFrame | None = None,
    name: str = "all",
) -> tuple[Forest.Forest, str]:
    """The trained forest and the folder it is saved in.

    A forest trained earlier on the same input with the same settings is
    loaded instead of trained again.
    """
    path = forest_path(spark, tables_dir, settings, name)
    if path_exists(spark, f"{path}/about/_SUCCESS"):
        return Forest.Forest.load(spark, path), path
    data = training if training is not None else training_rows(spark, tables_dir)
    model = Forest.train(data, settings, path)
    Forest.tree_shapes(spark, model).write.mode("overwrite").parquet(f"{path}/shapes")
    Forest.importances(spark, model).write.mode("overwrite").parquet(f"{path}/importances")
    if training is None:
        Forest.scores(spark, model, path, scoring_rows(spark, tables_dir)).write.mode("overwrite").parquet(
            f"{path}/scores"
        )
    return model, path


def _forest_table(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings, table: str
) -> DataFrame:
    """A description stored beside the saved forest, training it first if needed."""
    path = forest_path(spark, tables_dir, settings)
    if not path_exists(spark, f"{path}/{table}/_SUCCESS"):
        model, path = forest_model(spark, tables_dir, settings)
        describe = Forest.tree_shapes if table == "shapes" else Forest.importances
        describe(spark, model).write.mode("overwrite").parquet(f"{path}/{table}")
    return spark.read.parquet(f"{path}/{table}")


def forest_train(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings = Forest.ForestSettings()
) -> DataFrame:
    """Train (and save) the survival forest; describe each tree."""
    return _forest_table(spark, tables_dir, settings, "shapes").select("tree_id", "depth", "nodes", "leaves")


def stored_scores(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings = Forest.ForestSettings()
) -> DataFrame:
    """Hard and soft votes of every passenger to score, computed once per saved forest.

    The scores are written next to the saved model (``scores/``) when it is
    trained and read back by every later job that scores with the same
    forest and input.
    """
    path = forest_path(spark, tables_dir, settings)
    if not path_exists(spark, f"{path}/scores/_SUCCESS"):
        model, path = forest_model(spark, tables_dir, settings)
        if not path_exists(spark, f"{path}/scores/_SUCCESS"):
            Forest.scores(spark, model, path, scoring_rows(spark, tables_dir)).write.mode("overwrite").parquet(
                f"{path}/scores"
            )
    return spark.read.parquet(f"{path}/scores")


def stored_hard_votes(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings = Forest.ForestSettings()
) -> DataFrame:
    """``passengerId, votes, survived`` of every passenger to score."""
    return stored_scores(spark, tables_dir, settings).select("passengerId", "votes", "survived")


def forest_vote_counts(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings = Forest.ForestSettings()
) -> DataFrame:
    """Tree votes for class 1 and the majority class of each passenger to score."""
    return stored_hard_votes(spark, tables_dir, settings)


def forest_soft_vote_predictions(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings = Forest.ForestSettings()
) -> DataFrame:
    """Mean class-1 probability over the trees and the class it implies."""
    scored = stored_scores(spark, tables_dir, settings)
    return scored.select("passengerId", "p_survive", F.col("soft_survived").alias("survived"))


def feature_importance(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings = Forest.ForestSettings()
) -> DataFrame:
    """Importance of each of the seven features in the trained forest."""
    return _forest_table(spark, tables_dir, settings, "importances").select("feature", "importance")


def _held_out(
    spark: SparkSession, tables_dir: str, settings: Forest.ForestSettings, fold: int
) -> tuple[Forest.Forest, str, DataFrame]:
    """A forest trained without the passengers whose id is divisible by ``fold``, its folder, and those passengers.

    Labelled training lines are reduced to one per passengerId (smallest line
    id). Of the passengers held out, those labelled exactly 0 or 1 are returned.
    """
    rows = _usable(spark, tables_dir).filter(P.in_folder(P.TRAIN_FOLDER) & (F.col("width") == 12))
    rows = rows.select(
        "line_id",
        _strict_id("passengerId"),
        P.raw("survived").alias("survived_text"),
        F.coalesce("label", F.lit(0.0)).alias("label"),
        *P.FEATURES,
    )
    once = P.first_per_id(rows)
    held = F.col("passengerId") % F.lit(fold) == 0
    model, path = forest_model(spark, tables_dir, settings, training=once.filter(~held), name=f"holdout-{fold}")
    return model, path, once.filter(held & F.col("survived_text").isin("0", "1"))


def _accuracy(truth: Column, predicted: Column) -> list[Column]:
    """``held_out, correct, accuracy`` of a group of predictions."""
    correct = F.count(F.when(truth == predicted, 1))
    return [
        F.count(F.lit(1)).alias("held_out"),
        correct.alias("correct"),
        (correct / F.nullif(F.count(F.lit(1)), F.lit(0))).cast("double").alias("accuracy"),
    ]


def forest_holdout_accuracy(
    spark: SparkSession,
    tables_dir: str,
    settings: Forest.ForestSettings = Forest.ForestSettings(),
    fold: int = 5,
) -> DataFrame:
    """Accuracy on labelled passengers whose id is divisible by ``fold``.

    The other passengers train a forest that predicts them. The result is
    stored beside that forest and read back on later runs.
    """
    stored = f"{forest_path(spark, tables_dir, settings, f'holdout-{fold}')}/accuracy"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        model, path, test = _held_out(spark, tables_dir, settings, fold)
        votes = Forest.hard_votes(spark, model, path, test)
        outcome = test.select("passengerId", F.col("survived_text").cast("int").alias("truth")).join(votes, "passengerId")
        outcome.agg(*_accuracy(F.col("truth"), F.col("survived"))).write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored)


def forest_size_curve(
    spark: SparkSession,
    tables_dir: str,
    settings: Forest.ForestSettings = Forest.ForestSettings(),
    sizes: tuple[int, ...] = (1, 10, 100, 1000),
    fold: int = 5,
) -> DataFrame:
    """Accuracy on held-out passengers by the number of trees: ``trees, held_out, correct, accuracy``.

    Passengers are held out as in :func:`forest_holdout_accuracy`, whose forest
    this uses: the smaller forests are its first trees.
    """
    if max(sizes) > settings.num_trees:
        raise ValueError(f"the forest has {settings.num_trees} trees, not {max(sizes)}")
    model, path, test = _held_out(spark, tables_dir, settings, fold)
    votes = Forest.votes_by_size(spark, model, path, test, sizes)
    truth = test.select("passengerId", F.col("survived_text").cast("int").alias("truth"))
    outcome = votes.join(truth, "passengerId").groupBy("trees").agg(*_accuracy(F.col("truth"), F.col("survived")))
    # sizes without any held-out passenger get a row as well
    every = spark.createDataFrame([(size,) for size in sizes], "trees int").join(outcome, "trees", "left")
    return every.fillna(0, ["held_out", "correct"])


def _outputs(spark: SparkSession, tables_dir: str, output: str | None) -> str:
    return output or job_dir(spark, "classification_job", _input_digest(spark, tables_dir))


def _prediction_lines(votes: DataFrame) -> DataFrame:
    return votes.select(
        "passengerId",
        F.concat(F.col("passengerId").cast("string"), F.lit(","), F.col("survived").cast("string")).alias("line"),
    )


def _scored_records(spark: SparkSession, tables_dir: str, votes: DataFrame) -> DataFrame:
    recs = P.records(passenger_lines(spark, tables_dir)).filter(P.in_folder(P.TEST_FOLDER))
    predictions = votes.select("passengerId", F.col("survived").alias("prediction"))
    merged = P.merge_predictions(recs, predictions)
    return merged.select(
        "line_id", "passengerId", "survived", P.record_text(merged, TEST_RECORD_KEYS).alias("record")
    )


def _training_records(spark: SparkSession, tables_dir: str, keep_label: bool = False) -> DataFrame:
    recs = P.records(passenger_lines(spark, tables_dir)).filter(P.in_folder(P.TRAIN_FOLDER))
    return recs.select("line_id", "passengerId", P.record_text(recs, P.LABELLED if keep_label else TRAIN_RECORD_KEYS).alias("record"))


def classification_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    settings: Forest.ForestSettings = Forest.ForestSettings(),
) -> DataFrame:
    """Train the forest, score the test passengers and export the results.

    Below ``output``: ``predictions/`` (headerless ``passengerId,class``
    lines), ``test_records/`` (scored records as ``Map(...)`` lines) and
    ``train_records/`` (training records without their label). Lines of neither
    11 nor 12 fields go to ``set_aside/``. Each folder is replaced on a rerun. Returns ``passengerId, survived``.
    """
    out = _outputs(spark, tables_dir, output)
    _set_aside(passenger_lines(spark, tables_dir), out)
    votes = stored_hard_votes(spark, tables_dir, settings)
    write_lines(_prediction_lines(votes), f"{out}/predictions", "line")
    write_lines(_scored_records(spark, tables_dir, votes), f"{out}/test_records", "record")
    write_lines(_training_records(spark, tables_dir), f"{out}/train_records", "record")
    return votes.select("passengerId", "survived")


def prediction_export(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    settings: Forest.ForestSettings = Forest.ForestSettings(),
) -> DataFrame:
    """Write the predictions as headerless ``passengerId,class`` lines."""
    out = _outputs(spark, tables_dir, output)
    lines = _prediction_lines(stored_hard_votes(spark, tables_dir, settings))
    write_lines(lines, f"{out}/predictions", "line")
    return lines


def scored_test_records(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    settings: Forest.ForestSettings = Forest.ForestSettings(),
) -> DataFrame:
    """Write each test record with its predicted class as a ``Map(...)`` line."""
    out = _outputs(spark, tables_dir, output)
    recs = _scored_records(spark, tables_dir, stored_hard_votes(spark, tables_dir, settings))
    write_lines(recs, f"{out}/test_records", "record")
    return recs


def training_records_export(
    spark: SparkSession, tables_dir: str, output: str | None = None, keep_label: bool = False
) -> DataFrame:
    """Write each training record as a ``Map(...)`` line, with its label only if ``keep_label``."""
    out = _outputs(spark, tables_dir, output)
    recs = _training_records(spark, tables_dir, keep_label)
    write_lines(recs, f"{out}/train_records", "record")
    return recs


def labelled_training_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write each training record with its label as a ``Map(...)`` line.

    Below ``output``: ``labelled_records/`` and ``unlabelled/``, the training
    lines without an integer label. Both are replaced on a rerun.
    """
    out = _outputs(spark, tables_dir, output)
    training = passenger_lines(spark, tables_dir).filter(P.in_folder(P.TRAIN_FOLDER))
    recs = P.records(training)
    exported = recs.filter(F.col("survived").isNotNull()).select(
        "line_id", "passengerId", "survived", P.record_text(recs, P.LABELLED).alias("record")
    )
    write_lines(exported, f"{out}/labelled_records", "record")
    aside = training.join(recs.filter(F.col("survived").isNull()).select("line_id"), "line_id", "left_semi")
    aside.write.mode("overwrite").parquet(f"{out}/unlabelled")
    return exported


def passenger_fare_outliers(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Passengers whose fare is more than ``factor`` times the median fare of their class."""
    return P.fare_outliers(passenger_lines(spark, tables_dir), factor)


def curated_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers with missing ages filled in, and sex and port of embarkation as categories."""
    return P.curated(passenger_lines(spark, tables_dir))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature by feature, whether the passengers to be scored resemble those of the training files."""
    return P.feature_drift(passenger_lines(spark, tables_dir))


def _first_scores(scores: DataFrame) -> DataFrame:
    """Of each passenger's scored lines, the one with the smallest line id."""
    return scores.groupBy("passengerId").agg(F.min(F.struct("line_id", "survived")).alias("r")).select("passengerId", "r.*")


def passenger_score_stream(
    spark: SparkSession,
    model_path: str,
    landing: str,
    store: str | None = None,
    trigger: dict = S.AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score passenger files as they land with the forest saved at ``model_path``, resuming after a stop.

    Predictions are kept in a stored table with one row for each passenger:
    ``passengerId, line_id, survived``, by its line with the smallest id, whichever
    came first. Data lines with neither 11 nor 12 fields, or without an integer
    id, go to ``set_aside/`` below ``store``. The forest is loaded once and never
    trained again.
    """
    store = store or job_dir(spark, "passenger_score_stream", hashlib.sha1(f"{model_path}|{landing}".encode()).hexdigest()[:16])
    model = Forest.Forest.load(spark, model_path)
    table = MergedTable(f"{store}/scores", _first_scores)

    def score(batch: DataFrame, batch_id: int) -> None:
        lines = P.with_fields(P.data_lines(batch))
        good = P.usable_width() & is_integer_text(F.col("fields")[0])
        write_batch(lines.filter(~good).select("line_id", "path", "line_no", "value"), f"{store}/set_aside", batch_id)
        rows = P.features(lines.filter(good)).select("line_id", F.col("fields")[0].cast("int").alias("passengerId"), *P.FEATURES)
        votes = Forest.hard_votes(spark, model, model_path, P.first_per_id(rows).withColumn("line", F.struct("line_id", "passengerId")), "line")
        table.add(votes.select("line.*", "survived"), batch_id)

    with few_listing_tasks(spark):
        lines = read_line_files(spark, landing, max_files_per_trigger)
        query = lines.writeStream.option("checkpointLocation", f"{store}/checkpoint").trigger(**trigger).foreachBatch(score).start()
        query.awaitTermination()
    table.compact(spark)
    scores = table.read(spark)
    if scores is None:
        return spark.createDataFrame([], "passengerId int, line_id bigint, survived int")
    return scores.select("passengerId", "line_id", "survived")


def csv_file_classification(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    output: str,
    settings: Forest.ForestSettings = Forest.ForestSettings(),
) -> DataFrame:
    """Train the forest on the CSV files at one path, and predict survival for those at another.

    Each path is a file or a folder. Below ``output``, replaced on a rerun:
    ``model/``, ``predictions/`` (``passengerId,survived`` lines),
    ``test_records/`` and ``train_records/`` as in :func:`classification_job`,
    and ``set_aside/`` with data lines of neither 11 nor 12 fields. Returns
    ``file, passengerId, survived``, one row for each passenger of a scored
    file. A passenger on several lines of a file is scored by the first of
    them in text order, so the order of lines doesn't matter.
    """
    training, scoring = text_scan(spark, training_path, with_path=True), text_scan(spark, scoring_path, with_path=True)
    aside = P.with_fields(P.data_lines(training.unionByName(scoring))).filter(~P.usable_width())
    aside.select("path", "value", "width").write.mode("overwrite").parquet(f"{output}/set_aside")
    model = Forest.train(_labelled(_usable_lines(training)), settings, f"{output}/model")
    lines = _usable_lines(scoring).withColumn("passengerId", _strict_id("passengerId"))
    first = F.min(F.struct("value", *P.FEATURES)).alias("r")
    passengers = lines.groupBy(F.struct(F.col("path").alias("file"), "passengerId").alias("passenger")).agg(first)
    votes = Forest.hard_votes(spark, model, f"{output}/model", passengers.select("passenger", "r.*"), "passenger")
    votes.select("passenger.*", "survived").write.mode("overwrite").parquet(f"{output}/scored")
    scored = spark.read.parquet(f"{output}/scored")
    write_lines(_prediction_lines(scored), f"{output}/predictions", "line")
    numbered = F.lit(None).cast("long")  # lines of files have no number of their own
    records = P.records(scoring.withColumn("line_id", numbered)).drop("survived").withColumnRenamed("path", "file")
    records = records.join(scored, ["file", "passengerId"])
    write_lines(records.select(P.record_text(records, TEST_RECORD_KEYS).alias("record")), f"{output}/test_records", "record")
    known = P.records(training.withColumn("line_id", numbered))
    write_lines(known.select(P.record_text(known, TRAIN_RECORD_KEYS).alias("record")), f"{output}/train_records", "record")
    return scored


# DuckDB statements stating the same results over the table ``passenger_lines``;
# the test suite runs them as an independent check of the Spark jobs. Fields
# are split by cutting the line at quotes and replacing commas only in the
# pieces that lie outside quotes.
PASSENGER_FIELDS_SQL = r"""
WITH data AS (
  SELECT line_id, path, line_no, value FROM passenger_lines
  WHERE regexp_matches(value, '^[0-9]')),
split AS (
  SELECT *, list_transform(
           string_split(array_to_string(list_transform(string_split(value, '"'),
             lambda x, i: CASE WHEN i % 2 = 1 THEN replace(x, ',', chr(1)) ELSE x END), '"'), chr(1)),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM data),
lines AS (
  SELECT *, CAST(len(fields) AS INTEGER) AS width, contains(path, 'passengers/train/') AS is_train,
         CASE WHEN len(fields) = 12 THEN fields ELSE list_concat(fields[1:1], [NULL], fields[2:]) END AS f
  FROM split),
usable AS (SELECT * FROM lines WHERE width IN (11, 12))
"""

NUMBER_PATTERN_SQL = r"'^[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)[\x00-\x20]*$'"


def _num_sql(x: str, default: str = "0.0") -> str:
    return (
        f"coalesce(CASE WHEN regexp_matches({x}, {NUMBER_PATTERN_SQL}) "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END, {default})"
    )


def _int_sql(x: str, default: str = "0") -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({x} AS INTEGER) END, {default})"
    )


PASSENGER_DATA_LINES_SQL = PASSENGER_FIELDS_SQL + "SELECT line_id, path, value FROM data"

PASSENGER_SPLIT_SQL = PASSENGER_FIELDS_SQL + "SELECT line_id, width, fields FROM lines"

PASSENGER_BAD_LINES_SQL = PASSENGER_FIELDS_SQL + """
SELECT line_id, path, line_no, value,
       CASE WHEN width NOT IN (11, 12) THEN 'width'
            WHEN width = 11 AND is_train THEN 'unlabelled_training'
            ELSE 'bad_id' END AS reason
FROM lines
WHERE width NOT IN (11, 12) OR (width = 11 AND is_train)
   OR NOT coalesce(regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS INTEGER) IS NOT NULL, false)
"""

PASSENGER_FEATURES_SQL = PASSENGER_FIELDS_SQL + f"""
SELECT line_id, is_train, CAST(f[1] AS INTEGER) AS passengerId,
       CASE WHEN width = 12 THEN {_num_sql('f[2]')} END AS label,
       {_num_sql('f[3]')} AS pclass,
       CASE WHEN f[5] = 'male' THEN 1.0 ELSE 0.0 END AS sex,
       {_num_sql("CASE WHEN f[6] = '' THEN '40' ELSE f[6] END")} AS age,
       {_num_sql('f[7]')} AS sibSp, {_num_sql('f[8]')} AS parch,
       {_num_sql('f[9]')} AS ticket, {_num_sql('f[10]')} AS fare
FROM usable
"""

PASSENGER_INGEST_SQL = PASSENGER_FIELDS_SQL + f"""
SELECT line_id, is_train, CAST(f[1] AS INTEGER) AS passengerId,
       CASE WHEN width = 12 THEN {_int_sql('f[2]', 'NULL')} END AS survived,
       {_int_sql('f[3]')} AS pclass, replace(f[4], '"', '') AS name, f[5] AS sex,
       {_num_sql("CASE WHEN f[6] = '' THEN '40' ELSE f[6] END")} AS age,
       {_int_sql('f[7]')} AS sibSp, {_int_sql('f[8]')} AS parch, f[9] AS ticket,
       {_num_sql('f[10]')} AS fare, f[11] AS cabin, f[12] AS embarked
FROM usable
"""

PASSENGER_PARSE_REPORT_SQL = PASSENGER_FIELDS_SQL + f"""
, cells AS (
  SELECT unnest(['survived', 'pclass', 'age', 'sibSp', 'parch', 'ticket', 'fare']) AS field,
         unnest([f[2], f[3], f[6], f[7], f[8], f[9], f[10]]) AS text
  FROM usable)
SELECT field,
       count(*) FILTER (WHERE regexp_matches(text, {NUMBER_PATTERN_SQL})) AS parsed,
       count(*) FILTER (WHERE text = '') AS empty,
       count(*) FILTER (WHERE NOT regexp_matches(text, {NUMBER_PATTERN_SQL}) AND text <> '') AS unreadable
FROM cells WHERE text IS NOT NULL GROUP BY field
"""

PASSENGER_DUPLICATE_IDS_SQL = PASSENGER_FIELDS_SQL + """
, ids AS (
  SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS pid,
         path, value
  FROM lines)
SELECT pid AS passengerId, count(*) AS lines, count(DISTINCT value) AS texts,
       list_sort(list_distinct(list(path))) AS paths
FROM ids WHERE pid IS NOT NULL GROUP BY pid HAVING count(*) >= 2
"""

SURVIVAL_RATE_BY_CLASS_SEX_SQL = PASSENGER_FIELDS_SQL + f"""
, once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY TRY_CAST(f[1] AS INTEGER) ORDER BY line_id) AS rn
    FROM usable WHERE is_train AND width = 12 AND f[2] IN ('0', '1'))
  WHERE rn = 1)
SELECT {_int_sql('f[3]')} AS pclass, f[5] AS sex, count(*) AS passengers,
       CAST(sum(CAST(f[2] AS INTEGER)) AS BIGINT) AS survivors,
       sum(CAST(f[2] AS INTEGER)) / count(*) AS rate
FROM once GROUP BY 1, 2
"""

TRAINING_RECORDS_SQL = PASSENGER_FIELDS_SQL + f"""
SELECT line_id, CAST(f[1] AS INTEGER) AS passengerId,
       'Map(passengerId -> ' || CAST(CAST(f[1] AS INTEGER) AS VARCHAR)
       || ', pclass -> ' || CAST({_int_sql('f[3]')} AS VARCHAR)
       || ', name -> ' || replace(f[4], '"', '') || ', sex -> ' || f[5]
       || ', age -> ' || CAST({_num_sql("CASE WHEN f[6] = '' THEN '40' ELSE f[6] END")} AS VARCHAR)
       || ', sibSp -> ' || CAST({_int_sql('f[7]')} AS VARCHAR)
       || ', parch -> ' || CAST({_int_sql('f[8]')} AS VARCHAR)
       || ', ticket -> ' || f[9] || ', fare -> ' || CAST({_num_sql('f[10]')} AS VARCHAR)
       || ', cabin -> ' || f[11] || ', embarked -> ' || f[12] || ')' AS record
FROM usable WHERE is_train
"""

LABELLED_TRAINING_SQL = PASSENGER_FIELDS_SQL + f"""
, labelled AS (
  SELECT *, CASE WHEN width = 12 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS survived
  FROM usable WHERE is_train)
SELECT line_id, CAST(f[1] AS INTEGER) AS passengerId, survived,
       'Map(passengerId -> ' || CAST(CAST(f[1] AS INTEGER) AS VARCHAR) || ', survived -> ' || CAST(survived AS VARCHAR)
       || ', pclass -> ' || CAST({_int_sql('f[3]')} AS VARCHAR)
       || ', name -> ' || replace(f[4], '"', '') || ', sex -> ' || f[5]
       || ', age -> ' || CAST({_num_sql("CASE WHEN f[6] = '' THEN '40' ELSE f[6] END")} AS VARCHAR)
       || ', sibSp -> ' || CAST({_int_sql('f[7]')} AS VARCHAR)
       || ', parch -> ' || CAST({_int_sql('f[8]')} AS VARCHAR)
       || ', ticket -> ' || f[9] || ', fare -> ' || CAST({_num_sql('f[10]')} AS VARCHAR)
       || ', cabin -> ' || f[11] || ', embarked -> ' || f[12] || ')' AS record
FROM labelled WHERE survived IS NOT NULL
"""

ONCE_PER_ID_SQL = PASSENGER_FIELDS_SQL + """
, named AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS pid FROM usable),
once AS (SELECT * FROM named WHERE pid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pid ORDER BY line_id) = 1)
"""

PASSENGER_FARE_OUTLIERS_SQL = ONCE_PER_ID_SQL + f"""
, fares AS (
  SELECT pid, line_id, {_int_sql('f[3]', 'NULL')} AS pclass, {_num_sql('f[10]', 'NULL')} AS fare FROM once),
known AS (SELECT *, median(fare) OVER (PARTITION BY pclass) AS class_median FROM fares
          WHERE pclass IS NOT NULL AND isfinite(fare))
SELECT pid AS passengerId, line_id, pclass, fare, class_median FROM known WHERE fare > 5 * class_median
"""

CURATED_PASSENGERS_SQL = ONCE_PER_ID_SQL + f"""
, ages AS (SELECT *, {_num_sql('f[6]', 'NULL')} AS known FROM once)
SELECT pid AS passengerId, is_train, CASE WHEN f[2] IN ('0', '1') THEN CAST(f[2] AS INTEGER) END AS label,
       {_num_sql('f[3]')} AS pclass, CASE WHEN lower(f[5]) = 'male' THEN 1 ELSE 0 END AS sex,
       CASE WHEN isfinite(known) THEN known
            ELSE coalesce((SELECT avg(known) FROM ages WHERE isfinite(known)), 40) END AS age,
       {_num_sql('f[7]')} AS sibSp, {_num_sql('f[8]')} AS parch, {_num_sql('f[10]')} AS fare,
       CAST(dense_rank() OVER (ORDER BY f[12]) - 1 AS INTEGER) AS embarked
FROM ages
"""

FEATURE_DRIFT_SQL = PASSENGER_FIELDS_SQL + f"""
, named AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS pid FROM usable),
once AS (SELECT * FROM named WHERE pid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY is_train, pid ORDER BY line_id) = 1),
cells AS (
  SELECT is_train, unnest(['pclass', 'sex', 'age', 'sibSp', 'parch', 'ticket', 'fare']) AS feature,
         unnest([{_num_sql('f[3]')}, CASE WHEN f[5] = 'male' THEN 1.0 ELSE 0.0 END,
                 {_num_sql("CASE WHEN f[6] = '' THEN '40' ELSE f[6] END")}, {_num_sql('f[7]')}, {_num_sql('f[8]')},
                 {_num_sql('f[9]')}, {_num_sql('f[10]')}]) AS x
  FROM once),
known AS (SELECT * FROM cells WHERE isfinite(x)),
upto AS (
  SELECT feature, x, count(*) FILTER (WHERE is_train) OVER w AS a, count(*) FILTER (WHERE NOT is_train) OVER w AS b
  FROM known WINDOW w AS (PARTITION BY feature ORDER BY x)),
total AS (
  SELECT feature, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test
  FROM known GROUP BY feature)
SELECT feature, n_train, n_test, max(abs(a / n_train - b / n_test)) AS distance
FROM upto JOIN total USING (feature) GROUP BY ALL
"""
