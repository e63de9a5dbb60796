"""Passenger cleaning jobs against DuckDB statements and hand-worked lines."""

from __future__ import annotations

from statistics import median

import pytest

from quarry.operators import passengers as P
from quarry.plans import passengers as J
from tests.compare import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (J.passenger_data_lines, J.PASSENGER_DATA_LINES_SQL),
        (J.passenger_fields, J.PASSENGER_SPLIT_SQL),
        (J.passenger_bad_lines, J.PASSENGER_BAD_LINES_SQL),
        (J.passenger_features, J.PASSENGER_FEATURES_SQL),
        (J.passenger_ingest, J.PASSENGER_INGEST_SQL),
        (J.passenger_parse_report, J.PASSENGER_PARSE_REPORT_SQL),
        (J.passenger_duplicate_ids, J.PASSENGER_DUPLICATE_IDS_SQL),
        (J.survival_rate_by_class_sex, J.SURVIVAL_RATE_BY_CLASS_SEX_SQL),
        (J.training_records_export, J.TRAINING_RECORDS_SQL),
        (J.labelled_training_export, J.LABELLED_TRAINING_SQL),
        (J.passenger_fare_outliers, J.PASSENGER_FARE_OUTLIERS_SQL),
        (J.curated_passengers, J.CURATED_PASSENGERS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_passenger_jobs_match_sql(spark, data_root, scale, job, sql):
    tables = str(data_root / scale)
    assert_same(job(spark, tables), duck(tables, sql))


# Invented lines (made up for the test) with their worked-out features.
WORKED = [
    ("1,0,3,\"Doe, Mr. A\",male,22,1,0,X/1 77,7.25,,S", [3, 1, 22, 1, 0, 0, 7.25], 0.0),
    ("2,3,\"Roe, Ms. \"\"B\"\"\",female,,0,0,123,,,Q", [3, 0, 40, 0, 0, 123, 0], None),
    ("3,1,2,\"Poe\",Male,n/a,1.5,0,9,5,,", [2, 0, 0, 1.5, 0, 9, 5], 1.0),
]


def test_features_of_worked_lines(spark):
    rows = [(i, "passengers/test/x.csv", i, v) for i, (v, _, _) in enumerate(WORKED)]
    rows.append((9, "passengers/test/x.csv", 9, "4,1,short"))
    rows.append((10, "passengers/test/x.csv", 10, "PassengerId,Pclass"))
    rows.append((11, "passengers/test/x.csv", 11, " 5,1,x"))
    df = spark.createDataFrame(rows, "line_id long, path string, line_no long, value string")
    d = P.with_fields(P.data_lines(df)).filter(P.usable_width())
    got = {r.line_id: r for r in P.features(d).collect()}
    assert sorted(got) == [0, 1, 2]
    for i, (_, feats, label) in enumerate(WORKED):
        assert [got[i][c] for c in P.FEATURES] == [float(x) for x in feats]
        assert got[i].label == label
    recs = {r.line_id: r for r in P.records(df).collect()}
    assert recs[1].name == "Roe, Ms. B"
    assert recs[2].sibSp == 0 and recs[2].embarked == "" and recs[0].cabin == ""
    bad = {r.line_id: r.reason for r in P.bad_lines(df).collect()}
    assert bad == {9: "width"}


def test_non_integer_passenger_id_fails(spark):
    # made-up line whose id is not an integer
    df = spark.createDataFrame(
        [(1, "passengers/test/x.csv", 1, '7x,3,"Doe, Mr. A",male,22,1,0,5,7.25,,S')],
        "line_id long, path string, line_no long, value string",
    )
    with pytest.raises(Exception, match="passengerId"):
        P.records(df).collect()
    assert [r.reason for r in P.bad_lines(df).collect()] == ["bad_id"]


def test_unlabelled_training_line_is_set_aside(spark):
    df = spark.createDataFrame(
        [(1, "passengers/train/x.csv", 1, '8,3,"Doe, Mr. A",male,22,1,0,5,7.25,,S')],
        "line_id long, path string, line_no long, value string",
    )
    assert [r.reason for r in P.bad_lines(df).collect()] == ["unlabelled_training"]


def test_record_text_format(spark):
    rows = [
        (1, "passengers/test/x.csv", 1, '1,0,3,"Doe, Mr. A",male,22,1,0,X/1 77,7.25,,S'),
        (2, "passengers/train/y.csv", 2, '2,1,1,"Roe, Ms. ""B""",female,,0,0,123,,C85,'),
    ]
    df = spark.createDataFrame(rows, "line_id long, path string, line_no long, value string")
    recs = P.records(df)
    test_keys = list(P.LABELLED)
    train_keys = [k for k in P.LABELLED if k != "survived"]
    got = {r.line_id: r.t for r in recs.select("line_id", P.record_text(recs, test_keys).alias("t")).collect()}
    assert got[1] == (
        "Map(passengerId -> 1, survived -> 0, pclass -> 3, name -> Doe, Mr. A, sex -> male, age -> 22.0, "
        "sibSp -> 1, parch -> 0, ticket -> X/1 77, fare -> 7.25, cabin -> , embarked -> S)"
    )
    got = {r.line_id: r.t for r in recs.select("line_id", P.record_text(recs, train_keys).alias("t")).collect()}
    assert got[2] == (
        "Map(passengerId -> 2, pclass -> 1, name -> Roe, Ms. B, sex -> female, age -> 40.0, "
        "sibSp -> 0, parch -> 0, ticket -> 123, fare -> 0.0, cabin -> C85, embarked -> )"
    )


def test_group_medians_are_exact(spark):
    groups = {"odd": [3, 1, 2], "even": [4, 1, 3, 2], "one": [7], "ties": [1, 1, 1, 9], "halves": [0.5, 0.5, 2.5, 2.5]}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    assert {r.g: r.median for r in P.group_medians(df, "g", "v").collect()} == {g: median(v) for g, v in groups.items()}


def test_unlabelled_training_lines_are_set_aside(spark, tmp_path):
    # made-up lines: a label, none, and one that is no integer
    lines = ["1,0,3,A,male,1,0,0,1,1,,S", "2,,3,B,male,1,0,0,1,1,,S", "3,x,3,C,male,1,0,0,1,1,,S", "4,3,D,male,1,0,0,1,1,,S"]
    rows = [(i, "passengers/train/a.csv", i, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, path string, line_no long, value string").write.parquet(str(tmp_path / "passenger_lines.parquet"))
    out = str(tmp_path / "out")
    exported = J.labelled_training_export(spark, str(tmp_path), out).collect()
    assert [(r.line_id, r.survived) for r in exported] == [(0, 0)]
    assert spark.read.text(f"{out}/labelled_records").count() == 1
    assert sorted(r.line_id for r in spark.read.parquet(f"{out}/unlabelled").collect()) == [1, 2, 3]


def test_curated_ages_without_any_known_age(spark):
    lines = spark.createDataFrame([(1, "passengers/test/a.csv", 1, "1,3,A,MALE,n/a,0,0,1,1,,")], "line_id long, path string, line_no long, value string")
    (row,) = P.curated(lines).collect()
    assert (row.age, row.sex, row.embarked, row.label, row.is_train) == (40.0, 1, 0, None, False)
