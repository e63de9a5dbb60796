"""Periodic runs against a plain version that tries every period. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import periodic_runs as P


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, from a look at every period and place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if i > start and length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((*key, period) for key, period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(seed: int) -> list[str]:
    r = random.Random(seed)
    out = []
    while len(out) < r.choice([5, 40, 300]):
        part = [r.choice("ab" if r.random() < 0.5 else "abcdefghij") for _ in range(r.choice([1, 2, 3, 5, 9, 17, 31]))]
        out += (part * r.randrange(1, 8))[: r.randrange(1, 200)]
    return out


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(P, "TILE_WORDS", 8)
    monkeypatch.setattr(P, "TILE_PERIODS", 8)


def test_tiles_hold_all_runs(small_tiles):
    for seed in range(600):
        words = np.unique(made_up(seed), return_inverse=True)[1].astype(np.int32)
        fragments = {
            (period, start + at, stop + at)
            for _, octave, at, margin, tile in P._tiles(words, np.array([0, len(words)]))
            for start, stop, period in P.periodic_stretches(tile, octave, margin)
        }
        merged: list[list[int]] = []
        for period, start, stop in sorted(fragments):
            if merged and merged[-1][0] == period and start + period <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], stop)
            else:
                merged.append([period, start, stop])
        got = sorted((a, b - a, p) for p, a, b in merged if b - a >= max(6, 4 * p))
        assert got == plain_runs(words.tolist()), seed


def test_runs_equal_a_plain_version(spark):
    texts = [None, "", " \n ", "a a a a a a", "a a a a a", "x\x0by\x0cx y x y\tx y", "é é É é é é é é é"]
    texts += [" ".join(made_up(seed)) for seed in range(80)] + ["w " * 60_000 + "end"]
    rows = [(i, t, "x") for i, t in enumerate([*texts, texts[3]])] + [(3, "again")]
    documents = spark.createDataFrame([(*r, "x")[:3] for r in rows], "doc_id long, text string, runs string")
    got = sorted(P.periodic_runs(documents.repartition(4)).collect(), key=lambda r: (r.doc_id, r.words_sha256))
    want = sorted(((i, (t or "").split()) for i, t, *_ in rows), key=lambda x: (x[0], hashlib.sha256(" ".join(x[1]).encode()).hexdigest()))
    assert len(got) == len(want)
    for r, (i, words) in zip(got, want, strict=True):
        runs = [(0, 60_000, 1)] if len(words) > 60_000 else plain_runs(words)
        assert (r.doc_id, [tuple(x) for x in r.runs]) == (i, runs)
        assert r.collapsed == (collapsed(words, runs) if runs else None)
    assert P.periodic_runs(documents.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    documents = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c"), (2, None)], "doc_id long, text string")
    first, second = P.run_report(documents).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"0,8,2\n8,8,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
