"""Search, trends, patterns and drift against plain-Python versions."""

from __future__ import annotations

import json
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import messages as M
from quarry.operators import passengers as PA
from quarry.operators import projects as PR
from quarry.plans import messages as MJ
from quarry.plans import passengers as PJ
from quarry.plans import projects as PRJ
from quarry.plans import text as T
from quarry.sources.broker import DEFAULT_TOPICS
from tests.compare import assert_same, duck
from tests.test_messages import _decode, _log, _tokens


def _words(text: str) -> list[str]:
    """Normalised words: white space divides, case, Unicode form and edge punctuation don't matter."""
    out = []
    for piece in re.split(r"[\s]+", text):
        piece = unicodedata.normalize("NFC", piece).lower()
        while piece and unicodedata.category(piece[0])[0] == "P":
            piece = piece[1:]
        while piece and unicodedata.category(piece[-1])[0] == "P":
            piece = piece[:-1]
        if piece:
            out.append(piece)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_search_scores(spark, data_root, scale):
    tables = str(data_root / scale)
    files = defaultdict(Counter)
    for r in T.text_lines(spark, tables).select("path", "value").collect():
        files[r.path].update(_words(r.value))
    lengths = {path: sum(c.values()) for path, c in files.items()}
    mean, n = sum(lengths.values()) / len(files), len(files)
    want = {}
    for phrase in T.SEARCHES:
        words = set(_words(phrase))
        d = {w: sum(w in c for c in files.values()) for w in words}
        for path, c in files.items():
            held = [w for w in words if w in c]
            if held:
                score = sum(
                    math.log(1 + (n - d[w] + 0.5) / (d[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * lengths[path] / mean) for w in held
                )
                want[phrase, path] = (len(held), pytest.approx(score))
    assert want
    assert {(r.search, r.path): (r.matched, r.score) for r in T.text_search(spark, tables).collect()} == want


def test_trending_words(spark, medium):
    counts = Counter()
    for topic, _, _, stamp, _, value in _log(medium):
        if topic in DEFAULT_TOPICS and value is not None:
            hour = stamp.replace(minute=0, second=0, microsecond=0, tzinfo=None)
            counts.update((hour, w) for w in _tokens(_decode(value)) if w)
    want = {}
    for hour in {h for h, _ in counts}:
        scored = []
        for (h, word), n in counts.items():
            if h == hour:
                before = sum(counts.get((hour - timedelta(hours=i), word), 0) for i in range(1, 25))
                scored.append((-24 * n / (24 + before), word.encode(), word, n, before))
        for rank, (score, _, word, n, before) in enumerate(sorted(scored)[:10], 1):
            want[hour, rank] = (word, n, before, pytest.approx(-score))
    got = MJ.stream_trending_words(spark, medium).collect()
    assert {(r.window_start.replace(tzinfo=None), r["rank"]): (r.word, r.n, r.n_before, r.score) for r in got} == want


def plain_patterns(rows: list[set], share: float) -> dict:
    own = Counter(i for items in rows for i in items)
    found = Counter(c for items in rows for n in range(2, len(items) + 1) for c in combinations(sorted(items), n))
    total = len(rows)
    return {
        c: (k, pytest.approx(k / total / math.prod(own[i] / total for i in c))) for c, k in found.items() if k >= share * total
    }


def test_frequent_patterns(spark):
    r = random.Random(3)
    for share in (0.01, 0.1, 0.5):
        rows = [{i for i in "abcdef" if r.random() < 0.4} for _ in range(r.choice([7, 100]))]
        df = spark.createDataFrame([(sorted(x),) for x in rows], "items array<string>")
        got = {tuple(x["items"]): (x.projects, x.lift) for x in PR.frequent_patterns(df, share).collect()}
        assert got == plain_patterns(rows, share)
    assert PR.frequent_patterns(df.limit(0)).count() == 0


def test_sector_theme_patterns(spark, small):
    latest = {}
    for r in PRJ.project_lines(spark, small).collect():
        try:
            record = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(record, dict) and record.get("id") is not None:
            key = (r.path.split("/")[1], r.line_no, r.line_id)
            latest[record["id"]] = max(latest.get(record["id"], ((),)), (key, record), key=lambda x: x[0])
    rows = []
    for _, record in latest.values():
        sectors = {f"sector: {s['Name']}" for s in record.get("majorsector_percent") or [] if s and s.get("Name") is not None}
        rows.append(sectors | {f"theme: {t}" for t in record.get("mjtheme") or [] if t is not None})
    got = {tuple(x["items"]): (x.projects, x.lift) for x in PRJ.sector_theme_patterns(spark, small).collect()}
    assert got == plain_patterns(rows, 0.01) and got


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_feature_drift_matches_sql(spark, data_root, scale):
    tables = str(data_root / scale)
    assert_same(PJ.feature_drift_report(spark, tables), duck(tables, PJ.FEATURE_DRIFT_SQL))


def test_drift_without_one_side(spark):
    df = spark.createDataFrame([("x", 1.0, True), ("x", 2.0, True)], "g string, v double, a boolean")
    assert [tuple(r) for r in PA.largest_gaps(df, "g", "v", "a").collect()] == [("x", 2, 0, None)]
    assert PJ.P.feature_drift(spark.createDataFrame([], "line_id long, path string, line_no long, value string")).count() == 7


def test_trending_ties_and_gaps(spark):
    # made-up counts of three hours, 25 hours apart at most
    rows = [(0, "a", 3), (0, "b", 3), (1, "a", 3), (25, "a", 3), (25, "c", 1)]
    df = spark.createDataFrame(rows, "h long, word string, n long").select(F.timestamp_seconds(F.col("h") * 3600).alias("window_start"), "word", "n")
    got = [(r["rank"], r.word, r.n_before) for r in M.trending(df, k=2).orderBy("window_start", "rank").collect()]
    assert got == [(1, "a", 0), (2, "b", 0), (1, "a", 3), (1, "a", 3), (2, "c", 0)]
