"""Lines that once broke parsing: very long CSV fields, and text that is almost a JSON object."""

from __future__ import annotations

from quarry.functions.parse import csv_fields
from quarry.operators.projects import field_profile, parse_lines
from quarry.plans.projects import json_file_explore
from quarry.sources.json_lines import infer_json


def test_very_long_fields(spark):
    plain, quoted = "x" * 200_000, '"' + 'a""' * 50_000 + '"'
    (row,) = spark.createDataFrame([(f"1,{plain},{quoted},end",)], "value string").select(csv_fields("value").alias("f")).collect()
    assert [len(x) for x in row.f] == [1, len(plain), 100_000, 3]  # doubled quotes stand for one


def test_summary_of_json_files(spark, tmp_path):
    # made-up records of two files, one of them in a folder below
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.json").write_text('{"countryname":"B","lendprojectcost":5700000}\n\n{"countryname":""} x\n{"countryname":""}\n')
    (tmp_path / "in" / "deep" / "b.json").write_text('{"countryname":"B"}\n{"countryname":"B","lendprojectcost":5699999}\n')
    (tmp_path / "in" / "blank.json").write_text(" \n")
    got = {r.file.rpartition("/")[2]: tuple(r)[1:] for r in json_file_explore(spark, str(tmp_path / "in")).collect()}
    assert got == {"a.json": (3, 1, 2, 1), "b.json": (2, 0, 1, 0)}
    (one,) = json_file_explore(spark, str(tmp_path / "in" / "a.json"), show=False).collect()
    assert tuple(one)[1:] == (3, 1, 2, 1)


def test_field_profile_compares_numbers_by_value(spark):
    values = ["9007199254740992", "9007199254740993", "1", "1.0", "1e0", "1.50", "1.5", "1e300", "0", "-0.0", "100", "100.0"]
    lines = spark.createDataFrame([(f'{{"n": {v}}}',) for v in values], "value string")
    (row,) = field_profile(lines).collect()
    assert (row.present, row.distinct_values) == (12, 7)
