"""Property tests: tokenising and CSV fields against plain-Python statements of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.parse import csv_fields
from quarry.functions.text import split_tokens

TEXT = st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "é", ",", '"', " ", "\n", "\x01"]), max_size=12)


def java_split_space(text: str) -> list[str]:
    """``String.split(" ")``: trailing empty tokens dropped; all-space text gives none."""
    parts = text.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if text != "" and parts == [""]:
        return []
    return parts


def csv_line(fields: list[str]) -> str:
    """Quote a field when it holds a comma or a quote, doubling inner quotes."""
    out = []
    for f in fields:
        if "," in f or '"' in f:
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_split_tokens_follows_java_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.toks for r in df.select("i", split_tokens("t").alias("toks")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split_space(t), repr(t)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(TEXT, min_size=1, max_size=6), min_size=1, max_size=30))
def test_csv_fields_round_trip(spark, rows):
    lines = [csv_line(fields) for fields in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, fields in enumerate(rows):
        assert got[i] == fields, lines[i]
