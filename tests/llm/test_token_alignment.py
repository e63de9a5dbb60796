"""Token alignment against a plain version that looks at every byte. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from quarry.llm import token_alignment as T
from quarry.llm.encoding import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files():
    return [tokenizer_file(None, name) for name in FILES]


def texts() -> list[str | None]:
    r = random.Random(4)
    words = ["the", "Größe", "naïve,", "e-mail.", "x" * 50, "<s>", "<|endoftext|>", "12,5", "😀", "日本語", "don't", "a▁b", " "]
    out = [None, "", " ", "  ", "\n", "a ", " a", "a\n b", "a \n\nb  ", "▁", ". ,", "a\x00b", "ﬁ é"]
    out += ["".join(r.choice(words) + r.choice(["", " ", "  ", "\n", "\t "]) for _ in range(r.randrange(1, 30))) for _ in range(150)]
    return out + ["the same text"] * 3 + ["word " * 3000]


def plain(all_texts: list[str | None], files: list[str]) -> list[tuple]:
    """Owners of every byte of each side, compared byte by byte."""
    a, b = T.vocabularies(*files)
    results, linked = [], []
    for text in all_texts:
        sides = []
        for v, ids in (
            (a, a.encoder.tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []),
            (b, b.encoder.tokenizer.encode(text) if text else []),
        ):
            sides.append([(i, bytes(v.data[v.starts[i] : v.starts[i] + v.lengths[i]])) for i in ids])
        if any(b"".join(x for _, x in side) != (" " + (text or "")).encode() for side in sides):
            sides = [[], []]
        owner = [[n for n, (_, x) in enumerate(side) for _ in x] for side in sides]
        links = sorted(set(zip(*owner, strict=True)))
        ends = [{sum(len(x) for _, x in side[: n + 1]) for n in range(len(side))} if len(side) < 400 else None for side in sides]
        groups = None
        if None not in ends:
            shown, last = [], [0, 0]
            for end in sorted(ends[0] & ends[1]):
                group = []
                for k, side in enumerate(sides):
                    n = owner[k][end - 1] + 1
                    group.append(",".join(str(i) for i, _ in side[last[k] : n]))
                    last[k] = n
                shown.append("|".join(group))
            groups = (len(shown), hashlib.sha256(";".join(shown).encode()).hexdigest() if shown else "")
        ids = [(sides[0][i][0], sides[1][j][0]) for i, j in links]
        linked.append(ids)
        results.append((len(sides[0]), len(sides[1]), len(links), groups))
    held = Counter(pair for ids in linked for pair in set(ids))
    best: dict[int, int] = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [(*r, sum(held[x] == best[x[0]] for x in ids), sum(held[x] for x in ids)) for r, ids in zip(results, linked, strict=True)]


def test_alignment_equals_a_plain_version(spark, files):
    rows = texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_a string")
    want = plain(rows, files)
    got = {r.doc_id: r for r in T.aligned_tokens(documents.repartition(3), *files).collect()}
    assert len(got) == len(rows)
    for i, (n_a, n_b, n_links, groups, n_best, count_sum) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_links, n_best, count_sum), (i, rows[i])
        assert groups is None or (r.n_groups, r.groups_sha256) == groups, (i, rows[i])


def test_several_portions_share_their_counts(files):
    a, b = T.vocabularies(*files)
    parts = [T._Portion(a, b, 3) for _ in range(2)]
    for part in parts:
        part.add(pa.array([1, 1]), pa.array(["the cat", "the dog"]))
    sent = [row for k, part in enumerate(parts) for row in part.rows(k)]
    blocks = defaultdict(list)
    for row in sent:
        if "block" in row:
            blocks[row["block"]].append(row)
    answers = [x for rows in blocks.values() for x in T._counted(b.size)(pa.Table.from_pylist(rows)).to_pylist()]
    highest = [n for x in answers if x["portion"] is None for n in x["highest"]]
    assert sorted(highest) == [2, 2, 4]


def test_slices_of_a_table(files):
    column = pa.array(["é ü", None, "the cat", "a"])
    whole = T.align(column, *T.vocabularies(*files))
    parts = [T.align(column[i : i + 1], *T.vocabularies(*files)) for i in range(4)]
    assert [i for part in parts for i in part.a] == whole.a.tolist()


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert T.aligned_tokens(empty, *files).count() == 0
