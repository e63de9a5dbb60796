"""Jobs without a SQL statement, checked against plain-Python brute force."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from quarry.plans import messages as MJ
from quarry.plans import projects as PJ
from quarry.plans import text as T


def _table(tables: str, name: str, cols: str = "*") -> list[tuple]:
    return duckdb.sql(f"SELECT {cols} FROM '{Path(tables) / (name + '.parquet')}'").fetchall()


def _tokens(text: str) -> list[str]:
    if text != "" and text.rstrip(" ") == "":
        return []
    return text.rstrip(" ").split(" ")


def _strip_p(w: str) -> str:
    i, j = 0, len(w)
    while i < j and unicodedata.category(w[i]).startswith("P"):
        i += 1
    while j > i and unicodedata.category(w[j - 1]).startswith("P"):
        j -= 1
    return w[i:j]


def test_normalized_word_count(spark, medium):
    want = Counter()
    for (v,) in _table(medium, "text_lines", "value"):
        for piece in re.split(r"\s+", v):
            w = _strip_p(unicodedata.normalize("NFC", piece).lower())
            if w:
                want[w] += 1
    got = {r.word: r.n for r in T.normalized_word_count(spark, medium).collect()}
    assert got == dict(want)


def test_distinct_word_estimate_within_bounds(spark, medium):
    exact = defaultdict(set)
    for path, v in _table(medium, "text_lines", "path, value"):
        exact[path].update(_tokens(v))
    got = {r.path: r.words_est for r in T.distinct_word_estimate(spark, medium).collect()}
    assert set(got) == set(exact)
    close = 0
    for path, words in exact.items():
        n, est = len(words), got[path]
        slack = 3 if n < 100 else 0
        assert abs(est - n) <= 0.15 * n + slack
        close += abs(est - n) <= 0.05 * n + slack
    assert close >= 0.95 * len(exact)


def test_heavy_hitters_meet_their_bounds(spark, medium):
    counts = Counter()
    for (v,) in _table(medium, "text_lines", "value"):
        counts.update(_tokens(v))
    total = sum(counts.values())
    got = {r.word: r.n_est for r in T.approx_top_words(spark, medium).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert abs(est - counts[w]) <= 0.0005 * total


def _records(tables: str):
    out = []
    for line_id, path, line_no, value in _table(tables, "project_lines", "line_id, path, line_no, value"):
        if value.strip() == "":
            continue
        try:
            obj = json.loads(value)
        except ValueError:
            continue
        if isinstance(obj, dict):
            day = re.search(r"dumps/(\d{4}-\d{2}-\d{2})/", path).group(1)
            out.append((line_id, day, line_no, obj))
    return out


def _current(tables: str):
    best = {}
    for line_id, day, line_no, obj in _records(tables):
        pid = obj.get("id")
        if pid is None:
            continue
        key = (day, line_no, line_id)
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, obj)
    return {pid: obj for pid, (_, obj) in best.items()}


def test_country_name_variants(spark, medium):
    spellings = Counter(obj["countryname"] for _, _, _, obj in _records(medium) if obj.get("countryname") is not None)
    norm = {s: unicodedata.normalize("NFC", s).strip().lower() for s in spellings}
    per_norm = Counter(norm.values())
    want = {s: (norm[s], n, per_norm[norm[s]]) for s, n in spellings.items()}
    got = {r.variant: (r.norm_name, r.records, r.spellings) for r in PJ.country_name_variants(spark, medium).collect()}
    assert got == want


def test_field_profile(spark, medium):
    present, non_null, values, scalar = Counter(), Counter(), defaultdict(set), defaultdict(lambda: True)
    for _, _, _, obj in _records(medium):
        for k, v in obj.items():
            present[k] += 1
            if v is None:
                continue
            non_null[k] += 1
            if isinstance(v, (dict, list)):
                scalar[k] = False
            elif isinstance(v, bool):
                values[k].add(("b", v))
            elif isinstance(v, (int, float)):
                values[k].add(("n", v))
            else:
                values[k].add(("s", v))
    got = {r.field: (r.present, r.non_null, r.distinct_values) for r in PJ.project_field_profile(spark, medium).collect()}
    want = {k: (present[k], non_null[k], len(values[k]) if scalar[k] else None) for k in present}
    assert got == want


def test_project_changes(spark, medium):
    per_dump = {}
    for line_id, day, line_no, obj in _records(medium):
        pid = obj.get("id")
        if pid is None:
            continue
        key = (line_no, line_id)
        if (pid, day) not in per_dump or key > per_dump[(pid, day)][0]:
            per_dump[(pid, day)] = (key, obj)
    by_id = defaultdict(list)
    for (pid, day), (_, obj) in per_dump.items():
        by_id[pid].append((day, obj))
    want = set()
    for pid, dumps in by_id.items():
        dumps.sort()
        for (_, old), (day, new) in zip(dumps, dumps[1:]):
            for f in PJ.P.CHANGE_FIELDS:
                a, b = old.get(f), new.get(f)
                if a != b:
                    enc = lambda x: None if x is None else json.dumps(x, ensure_ascii=False, separators=(",", ":"))
                    want.add((pid, day, f, enc(a), enc(b)))
    got = {(r.id, r.dump_date.isoformat(), r.field, r.old_value, r.new_value) for r in PJ.project_changes(spark, medium).collect()}
    assert got == want


def test_cost_quantiles_rank_bounds(spark, medium):
    costs = sorted(obj["lendprojectcost"] for obj in _current(medium).values() if obj.get("lendprojectcost") is not None)
    n = len(costs)
    got = {r.q: r.cost for r in PJ.approx_cost_quantiles(spark, medium).collect()}
    assert sorted(got) == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for q, cost in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(costs) if c == cost]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_project_schema_lists_nested_fields(spark, medium):
    rows = {r.path: (r.type, r.nullable) for r in PJ.project_schema(spark, medium).collect()}
    assert rows["lendprojectcost"] == ("bigint", True)
    assert rows["countryname"] == ("string", True)
    assert rows["majorsector_percent"][0] == "array"
    assert rows["majorsector_percent.element"][0] == "struct"
    assert rows["majorsector_percent.element.Percent"][0] == "bigint"
    assert rows["_id.$oid"][0] == "string"
    assert "_corrupt_record" in rows


def test_project_ingest_columns(spark, medium):
    got = {r.line_id: r for r in PJ.project_ingest(spark, medium).collect()}
    recs = _records(medium)
    assert set(got) == {line_id for line_id, _, _, _ in recs}
    for line_id, day, _, obj in recs[:300]:
        r = got[line_id]
        assert r.dump_date.isoformat() == day
        assert r.lendprojectcost == obj.get("lendprojectcost")
        assert r.themes == obj.get("mjtheme")
        want_sectors = obj.get("majorsector_percent")
        assert [(s.Name, s.Percent) for s in r.sectors] == [(s.get("Name"), s.get("Percent")) for s in want_sectors]
        if obj.get("closingdate"):
            assert r.closingdate.strftime("%Y-%m-%dT%H:%M:%SZ") == obj["closingdate"]


def _log(tables: str):
    rows = duckdb.sql(
        f"SELECT topic, partition, \"offset\", any_value(timestamp), any_value(key), any_value(value) "
        f"FROM '{Path(tables) / 'stream_records.parquet'}' GROUP BY ALL"
    ).fetchall()
    return [(t, p, o, ts.replace(tzinfo=None), k, v) for t, p, o, ts, k, v in rows]


def test_key_activity(spark, medium):
    acc = {}
    for t, _, _, ts, k, _ in _log(medium):
        key = (t, None if k is None else bytes(k))
        n, lo, hi = acc.get(key, (0, ts, ts))
        acc[key] = (n + 1, min(lo, ts), max(hi, ts))
    want = {(t, None if k is None else k.decode("utf-8", "replace")): v for (t, k), v in acc.items()}
    got = {(r.topic, r.key): (r.records, r.first_ts, r.last_ts) for r in MJ.stream_key_activity(spark, medium).collect()}
    assert got == want


@pytest.mark.parametrize("what", ["keys", "words"])
def test_stream_distinct_estimates_within_bounds(spark, medium, what):
    exact = defaultdict(set)
    for t, _, _, ts, k, v in _log(medium):
        hour = ts.replace(minute=0, second=0, microsecond=0)
        if what == "keys" and k is not None:
            exact[(t, hour)].add(bytes(k))
        if what == "words" and v is not None and t in ("test", "topic_test", "test_topic"):
            exact[hour].update(_tokens(bytes(v).decode("utf-8", "replace")))
    if what == "keys":
        got = {(r.topic, r.window_start): r.keys_est for r in MJ.stream_distinct_keys_estimate(spark, medium).collect()}
        slack = 2
    else:
        got = {r.window_start: r.words_est for r in MJ.stream_distinct_words_estimate(spark, medium).collect()}
        slack = 3
    exact = {k: len(v) for k, v in exact.items() if v}
    assert set(got) >= set(exact)
    close = 0
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.15 * n, slack)
        close += abs(got[key] - n) <= max(0.05 * n, slack)
    assert close >= 0.95 * len(exact)


def test_batch_preview_is_first_ten_of_each_batch(spark, medium):
    counts = MJ.stream_word_count(spark, medium).collect()
    preview = MJ.stream_batch_preview(spark, medium).collect()
    per_batch = defaultdict(list)
    for r in counts:
        per_batch[r.batch_id].append((-r.n, r.word))
    want = set()
    for b, items in per_batch.items():
        for neg, w in sorted(items)[:10]:
            want.add((b, w, -neg))
    assert {(r.batch_id, r.word, r.n) for r in preview} == want


def test_status_transitions(spark, medium):
    per_dump = {}
    for line_id, day, line_no, obj in _records(medium):
        pid = obj.get("id")
        if pid is None:
            continue
        key = (line_no, line_id)
        if (pid, day) not in per_dump or key > per_dump[(pid, day)][0]:
            per_dump[(pid, day)] = (key, obj.get("status"))
    by_id = defaultdict(list)
    for (pid, day), (_, status) in per_dump.items():
        by_id[pid].append((day, status))
    moves, ids = Counter(), defaultdict(set)
    for pid, dumps in by_id.items():
        dumps.sort()
        for (_, a), (_, b) in zip(dumps, dumps[1:]):
            if a != b:
                moves[(a, b)] += 1
                ids[(a, b)].add(pid)
    got = {(r.old_status, r.new_status): (r.transitions, r.projects) for r in PJ.status_transitions(spark, medium).collect()}
    assert got == {k: (n, len(ids[k])) for k, n in moves.items()}


def test_late_share_by_topic_hour(spark, medium):
    late = MJ.late_record_report(spark, medium).collect()
    rows = MJ.late_share_by_topic_hour(spark, medium).collect()
    assert sum(r.records for r in rows) == len(_log(medium))
    assert sum(r.late for r in rows) == len(late)
    for r in rows:
        assert 0 <= r.late <= r.records and abs(r.share - r.late / r.records) < 1e-12
