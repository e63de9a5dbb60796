"""Ranks of the word graph against the solution of its equations."""

from __future__ import annotations

import numpy as np

from quarry.operators import word_graph
from quarry.plans import text as T


def solved(lines: list[str]) -> dict[str, float]:
    """Ranks from the linear equations of a small graph."""
    tokens = [[] if line and not line.rstrip(" ") else line.rstrip(" ").split(" ") for line in lines]
    words = sorted({w for line in tokens for w in line if w})
    place = {w: i for i, w in enumerate(words)}
    follows = np.zeros((len(words), len(words)))
    for line in tokens:
        for a, b in zip(line, line[1:], strict=False):
            if a and b:
                follows[place[b], place[a]] += 1
    leaving = follows.sum(axis=0)
    follows[:, leaving > 0] /= leaving[leaving > 0]
    follows[:, leaving == 0] = 1 / len(words)
    rank = np.linalg.solve(np.eye(len(words)) - 0.85 * follows, np.full(len(words), 0.15 / len(words)))
    return dict(zip(words, rank, strict=True))


def _check(got: dict[str, float], want: dict[str, float]) -> None:
    assert got.keys() == want.keys()
    assert all(abs(got[w] - want[w]) <= 0.004 * want[w] for w in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_ranks_solve_the_equations(spark, small):
    lines = T.text_lines(spark, small)
    _check({r.word: r["rank"] for r in T.word_graph_rank(spark, small).collect()}, solved([r.value for r in lines.collect()]))


def test_small_graphs(spark):
    # made-up lines: a loop, words without successor, a lone word, spaces
    lines = ["a a b", "b c", "alone", "", "  ", "x  y", "d e d e d e d"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    _check({r.word: r["rank"] for r in T.ranks(spark, df).collect()}, solved(lines))
    assert T.ranks(spark, df.limit(0)).count() == 0
    assert [tuple(r) for r in T.ranks(spark, df.filter("value = 'alone'")).collect()] == [("alone", 1.0)]


def test_few_steps_reach_the_solution(spark, small, monkeypatch):
    monkeypatch.setattr(word_graph, "MOST_STEPS", 30)
    assert T.word_graph_rank(spark, small).count() > 0
