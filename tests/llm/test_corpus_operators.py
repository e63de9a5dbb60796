"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import corpus, decontamination, exact_dedup, language, language_model, near_dedup, packing
from quarry.llm import personal_data, quality, token_files, toxicity
from quarry.llm.encoding import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, spans string"


def sentence(seed: int, words: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randrange(2, 7))) for _ in range(words)) + "."


def table(spark, texts: list[tuple]):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None, None, None, None, "x") for i, t in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, sentence(4, 30_000)), (5, "Short."), (5, "Short."), (6, "short."), (7, "é 😀"), (8, "x" * 300_000)]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def test_exact_duplicates_match_grouping(odd, none):
    def key(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    groups = {k: [i for i, t in ODD if key(t) == k] for k in {key(t) for _, t in ODD}}
    got = exact_dedup.exact_duplicates(odd).collect()
    assert len(got) == len(ODD)
    want = Counter((i, max(groups[key(t)]), len(groups[key(t)])) for i, t in ODD)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_alignment_equals_longest_common_subsequence():
    r = random.Random(1)
    for _ in range(400):
        a = [r.randrange(1, 9) for _ in range(r.randrange(1, 30))]
        b = [x for x in a if r.random() > 0.08] + [1] * r.randrange(2)
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        want = best[-1][-1] / (len(a) + len(b) - best[-1][-1])
        got = near_dedup.aligned(np.array(a, np.uint64), np.array(b, np.uint64))
        assert got == pytest.approx(want if want >= 0.8 else 0.0)


def test_near_duplicates_form_classes(spark, odd, none):
    base = sentence(9, 400).split()
    copies = [(i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(20, 380, 12)]
    others = [(1000 + i, sentence(100 + i)) for i in range(10)]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, copies + others)).collect()}
    assert {got[i].class_id for i, _ in copies} == {20}
    assert all(got[i].kept for i, _ in others) and sum(r.kept for r in got.values()) == 11
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(odd).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    assert near_dedup.near_duplicates(none).count() == 0


def test_short_near_duplicates_always_meet():
    def keys(words):
        items = near_dedup.shingles(np.array(words, np.uint64))
        sketches = near_dedup.order_sketches(items)
        return items, {*enumerate(sketches.tolist()), *((16, k) for k in near_dedup.short_keys(items).tolist())}

    r = random.Random(3)
    for _ in range(2000):
        words = [r.randrange(1, 1 << 60) for _ in range(r.randrange(8, 16))]
        changed = r.choice([[*words, 7], [7, *words], [7, *words[1:]], [*words[:-1], 7], [7, *words, 8], [*words, 7, 8]])
        (a, own), (b, other) = keys(words), keys(changed)
        assert own & other or not near_dedup.aligned(a, b)


def test_reordered_benchmark_texts_are_found(spark, odd, none):
    a, b, c = (sentence(i, 15) for i in (21, 22, 23))
    items = spark.createDataFrame([(1, f"{a} {b} {c}"), (2, "too short"), (3, None)], "item_id long, text string")
    documents = table(spark, [(1, f"{sentence(30)} {c} and {a} or {b}"), (2, f"{a} {sentence(31)}"), (3, sentence(32))])
    (found,) = decontamination.contaminated(documents, items).collect()
    assert (found.doc_id, found.item_id, found.coverage, len(found.tiles)) == (1, 1, 1.0, 3)
    assert decontamination.contaminated(odd, items).count() == decontamination.contaminated(none, items).count() == 0
    assert decontamination.contaminated(documents, items.limit(0)).count() == 0


def plain_tiles(text: list[int], places: list[int], item: list[int]) -> list[tuple[int, int, int]]:
    """Greedy string tiling that compares every pair of places for every tile."""
    free, free_item, found = [True] * len(text), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (
                    i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                    and free[i + n] and free_item[j + n] and places[i + n] == places[i] + n
                ):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < 5:
            return found
        found.append((places[i], j, n))
        free[i : i + n] = free_item[j : j + n] = [False] * n


def test_tiles_equal_those_of_a_plain_version():
    r = random.Random(7)
    for _ in range(300):
        words = r.choice([1, 2, 3, 9])
        text, item = ([r.randrange(words) for _ in range(r.randrange(40))] for _ in range(2))
        text += item[: r.randrange(len(item) + 1)]
        places = np.cumsum([r.random() < 0.9 or 3 for _ in text]).astype(int).tolist()
        assert decontamination.tiles(np.array(text, int), np.array(places, int), np.array(item, int)) == plain_tiles(text, places, item)


def test_repetitive_texts_take_seconds(spark):
    items = spark.createDataFrame([(1, "again " * 1000 + "other"), (2, "ab " * 40)], "item_id long, text string")
    documents = table(spark, [(1, "again " * 100_000), (2, "ab ba " * 50_000)])
    begin = time.monotonic()
    (found,) = decontamination.contaminated(documents, items).collect()
    assert (found.doc_id, found.item_id, [t.words for t in found.tiles]) == (1, 1, [1000])
    assert time.monotonic() - begin < 30


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_get_the_ids_of_whole_texts(name):
    r = random.Random(2)
    encoder = WordEncoder(tokenizer_file(None, name))
    texts = ["", " a  b\n\n c ", "don't I'll", "a　 b", "<|endoftext|>", "Ünï. 12٣ É,."]
    texts += ["".join(r.choice(" \n\tabÉ'.,1%\r\xa0") for _ in range(30)) for _ in range(1000)]
    texts += ["".join(r.choice("abÉß×…'.,! ") for _ in range(30)) for _ in range(1000)]
    ids, lengths = encoder.encode(pa.array([None, *texts])).closed(7)
    found = np.split(ids, np.cumsum(lengths)[:-1])
    for text, one in zip(["", *texts], found, strict=True):
        assert one.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]


def _ids(name: str, end: int) -> Counter:
    tokenizer = WordEncoder(tokenizer_file(None, name)).tokenizer
    return Counter(
        (i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], np.uint32).tobytes()) for i, t in ODD
    )


def test_packed_pieces_make_up_all_documents(odd, none):
    pieces = packing.packed(odd, tokenizer_file(None, "byte_bpe_50k.json")).orderBy("sequence_id", "offset").collect()
    filled = Counter()
    documents, open_ids = Counter(), b""
    for p in pieces:
        assert p.offset == filled[p.sequence_id] and len(p.ids) == 4 * p.length and len(open_ids) == 4 * p.start
        filled[p.sequence_id] += p.length
        open_ids += bytes(p.ids)
        if len(open_ids) == 4 * p.doc_tokens:
            documents[p.doc_id, open_ids] += 1
            open_ids = b""
    assert documents == _ids("byte_bpe_50k.json", 0) and max(filled.values()) <= 1024
    assert packing.packed(none, tokenizer_file(None, "byte_bpe_50k.json")).count() == 0


def test_cuts_cost_least():
    r = random.Random(5)
    for _ in range(100):
        places = np.cumsum([r.randrange(1, 9) for _ in range(12)])
        costs = np.array([r.choice([0.0, 1.0, 3.0]) for _ in places])
        at, best = [0, *places.tolist()], [0.0]
        for j in range(1, len(at)):
            sizes = ((i, at[j] - at[i]) for i in range(j) if at[j] - at[i] <= 16)
            best.append(min(best[i] + (0 if n in (8, 16) else 16 - n) for i, n in sizes) + costs[j - 1])
        cuts = packing.best_cuts(places, costs, 16)
        paid = sum(0 if n in (8, 16) else 16 - n for n in np.diff([0, *cuts])) + sum(costs[np.isin(places, cuts)])
        assert paid == best[-1] and cuts[-1] == places[-1]


def test_token_files_round_trip(spark, odd, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd, tokenizer_file(None, "word_bpe_49k.json"), path)
    back = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in back) == _ids("word_bpe_49k.json", 1)
    assert [r.start for r in back] == np.r_[0, np.cumsum([r.n_tokens for r in back])[:-1]].tolist()
    assert [r.doc_id for r in back] == sorted(i for i, _ in ODD)


def test_grammar_decodes_any_range():
    r = np.random.default_rng(1)
    ids = np.tile(r.integers(0, 40, 500), 40).astype(np.uint32)
    grammar = token_files.compress(ids, np.arange(99, len(ids), 100), 100)
    assert len(grammar.symbols) < len(ids) / 3 and (grammar.decode() == ids).all()
    assert all((grammar.decode(a, a + 333) == ids[a : a + 333]).all() for a in range(0, len(ids), 777))


def test_language_model_counts_and_sums_to_one(spark, odd, tmp_path):
    texts = ["a b a c", "a b", "b b c", None, ""]
    model = language_model.train_language_model(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path / "m"))
    assert (model.train_tokens, model.vocabulary) == (14, 4)
    for context in ("a", "b", "c", "unseen"):
        first = language_model.tokens(pa.array([context]))[0][0]
        total = 0.0
        for word in ("a", "b", "c", None, "never"):  # None stands for the end
            row = language_model.tokens(pa.array([word or ""]))[0][0]
            total += 10 ** _chance(model, row, first)
        assert total == pytest.approx(1.0)
    scored = language_model.score_texts(odd, model).collect()
    assert {r.doc_id: r.n_tokens for r in scored} == {1: 1, 2: 1, 3: 1, 4: 30_001, 5: 2, 6: 2, 7: 3, 8: 2}


def test_a_lost_file_of_the_model_is_an_error(spark, tmp_path):
    texts = spark.createDataFrame([("a b c",)], "text string")
    model = language_model.train_language_model(texts, str(tmp_path / "m"))
    for file in (tmp_path / "m" / "pairs").iterdir():
        file.rename(tmp_path / file.name)
    with pytest.raises(FileNotFoundError):
        model.score(pa.array(["a b"]))


def _chance(model, word, before, monkey=language_model) -> float:
    original = monkey.tokens
    monkey.tokens = lambda _: (np.array([word]), np.array([before]), np.zeros(1, np.int64))
    try:
        return model.score(None)["score"][0]
    finally:
        monkey.tokens = original


def test_personal_data_is_located(spark, none):
    text = "é 😀 write to a.b@mail.org or +49 (30) 123456, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 not 4111 1111 1111 1112"
    texts = [(1, text), (2, None), (3, "x" * 100_000), (4, "1-" * 50_000 + "1")]
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert got.pop(1) == [("email", "a.b@mail.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123456")]
    assert got == {2: [], 3: [], 4: []}
    assert personal_data.personal_data(none).count() == 0


def test_a_name_that_gives_a_number_away_is_replaced(spark):
    # made-up people; only Zorbian stands beside the number again and again
    texts = [(i, f"{sentence(i, 20)} Zorbian +49 30 5550199 {sentence(50 + i, 20)}") for i in range(6)]
    texts += [(100 + i, sentence(200 + i, 60)) for i in range(300)] + [(999, "Zorbian went home.")]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert "Zorbian" not in " ".join(clean.values()) and "5550199" not in " ".join(clean.values())
    assert clean[100] == texts[6][1]


def test_a_name_seen_in_two_texts_is_replaced(spark):
    # made-up people; the address begins with a name that stands beside it
    texts = [(i, f"{sentence(i, 20)} Zorbian zorbian@mail.org +49 30 5550199 {sentence(50 + i, 20)}") for i in range(2)]
    texts += [(100 + i, sentence(200 + i, 60)) for i in range(600)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert all(" [email] [phone] " in clean[i] and "orbian" not in clean[i] for i in range(2))
    assert clean[100] == texts[2][1]


@pytest.mark.parametrize("size", [50, 5000])
def test_a_word_seen_once_is_left_alone(spark, size):
    # made-up people; nothing but one text tells that the names go with the number
    texts = [(1, "Zorbian and Quenda +49 30 5550199 again"), (2, "no name here +49 30 5550199 again")]
    texts += [(100 + i, sentence(200 + i, 20)) for i in range(size)]
    spans = {r.doc_id: {s.value for s in r.spans} for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert spans[1] == spans[2] == {"+49 30 5550199", "again"} and not any(spans[i] for i, _ in texts[2:])


def test_patterns_match_those_of_python(spark):
    r = random.Random(11)
    parts = ["a.b@c.d", "x@y", "1.2.3.4", "255.255.255.255", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1", "é"]
    texts = ["".join(r.choice([*parts, *"ab@.+-0123456789 ()%_"]) for _ in range(r.randrange(12))) for _ in range(400)]

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    found = personal_data.protected_values(table(spark, list(enumerate(texts)))).select("doc_id", "text", personal_data._of_kinds(*rules).alias("s"))
    for row in found.collect():
        want = [
            (kind, m.start(), m.end())
            for kind, (pattern, counts) in rules.items()
            for m in re.finditer(pattern, row.text)
            if counts(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        assert [(s.kind, s.start, s.end) for s in row.s] == want, row.text


def test_copies_do_not_hide_a_name(spark):
    # made-up people; one of three texts with the name has many copies
    texts = [(i, f"{sentence(i, 20)} Zorbian +49 30 5550199 {sentence(50 + i, 20)}") for i in range(3)]
    texts += [(1000 + i, texts[0][1]) for i in range(300)] + [(100 + i, sentence(200 + i, 60)) for i in range(600)]
    clean = [r.text for r in personal_data.sanitise(table(spark, texts)).collect()]
    assert len(clean) == len(texts) and "Zorbian" not in " ".join(clean)


def _labelled(spark, good, bad, column):
    n = len(good)
    documents = table(spark, list(enumerate(good + bad)))
    labels = spark.createDataFrame([(i, int(i < n)) for i in range(2 * n)], f"doc_id long, {column} int")
    return documents, labels


def test_quality_and_toxicity_on_held_out_texts(spark, odd, none):
    plain = [sentence(i) for i in range(300)]
    noisy = [re.sub(" ", "%% ## ", sentence(1000 + i, 60)) for i in range(300)]
    documents, labels = _labelled(spark, plain, noisy, "quality")
    model = quality.learn_quality(documents, labels)
    held_out = documents.where(quality.fold("doc_id", quality.FOLDS) == 0)
    scores = quality.score_quality(held_out, model).select("doc_id", "quality_score").collect()
    assert np.mean([(r.quality_score >= 0.3) == (r.doc_id < 300) for r in scores]) > 0.97
    assert quality.score_quality(odd, model).count() == len(ODD)
    assert quality.learn_quality(none, labels.limit(0)).scores(pa.array(["a"])) == [0.5]

    rude = [f"{sentence(2000 + i, 40)} blorgface {sentence(3000 + i, 40)}" for i in range(300)]
    documents, labels = _labelled(spark, rude, plain, "toxic")
    model = toxicity.learn_toxicity(documents, labels)
    held_out = documents.where(toxicity.fold("doc_id", toxicity.FOLDS) == toxicity.HELD_OUT)
    scores = toxicity.score_toxicity(held_out, model).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id < 300) for r in scores]) > 0.97
    assert toxicity.score_toxicity(odd, toxicity.learn_toxicity(none, labels.limit(0))).where("toxicity > 0.01").count() == 0


def test_a_word_at_the_end_of_long_texts_is_learnt(spark):
    clean = [f"{sentence(i, 40)} " * 100 for i in range(200)]  # 20,000 characters, few different words
    rude = [f"{sentence(1000 + i, 40)} " * 100 + "blorgface" for i in range(200)]
    documents, labels = _labelled(spark, rude, clean, "toxic")
    scores = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels)).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id < 200) for r in scores]) > 0.97


def test_pieces_come_from_all_over(spark):
    texts = ["short", "".join(chr(0x4E00 + i) for i in range(5000))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(corpus.spread_pieces(160).alias("t")).collect()
    assert rows[0].t == "short"
    pieces = rows[1].t.split(" ")
    assert [len(p) for p in pieces] == [10] * 16 and pieces[0] == texts[1][:10] and pieces[-1] == texts[1][-10:]


def test_languages_on_held_out_texts(spark, odd):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "éèàçê"}
    rows = []
    for i in range(240):
        lang = list(alphabets)[i % 3]
        r = random.Random(i)
        rows.append((i, " ".join("".join(r.choices(alphabets[lang], k=5)) for _ in range(40)), lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.learn_languages(documents)
    found = language.identify_languages(documents, network).join(documents.select("doc_id", "lang"), "doc_id")
    held_out = found.where(language.fold("doc_id", language.FOLDS) == 0)
    assert held_out.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    languages = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, network).collect()}
    assert [languages[i] for i in (1, 2, 3)] == ["und"] * 3
    assert set(language.identify_languages(odd, language.learn_languages(odd)).toPandas().lang_pred) == {"und"}


def test_folds_follow_the_id_as_text(spark):
    row = spark.range(5, 6).select(quality.fold("id", 10)).first()
    assert row[0] == zlib.crc32(b"5") % 10
