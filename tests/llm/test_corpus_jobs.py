"""The jobs over whole folders and the pipeline: every result column recomputed in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import decontamination, exact_dedup, language, language_model, near_dedup, packing
from quarry.llm import personal_data, quality, token_files, toxicity
from quarry.llm.encoding import WordEncoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts(spark, small) -> dict[int, str]:
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def by_id(df, texts: dict[int, str]) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == texts.keys()
    return found


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, np.uint32).tobytes())


def encoded(name: str, texts: dict[int, str], end: int) -> dict[int, list[int]]:
    tokenizer = WordEncoder(tokenizer_file(None, name)).tokenizer
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, end] for i, t in texts.items()}


def test_exact_duplicates_job(spark, small, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lower(text)].append(i)
    for i, r in by_id(exact_dedup.exact_duplicates_job(spark, small), texts).items():
        content = lower(texts[i])
        group = groups[content]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), i == max(group))
        assert r.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_near_duplicates_job(spark, small, texts):
    found = by_id(near_dedup.near_duplicates_job(spark, small), texts)
    kept = Counter(r.class_id for r in found.values() if r.kept)
    assert kept.keys() == {r.class_id for r in found.values()} and set(kept.values()) == {1}
    same = defaultdict(set)
    for i, r in found.items():
        same[texts[i]].add(r.class_id)
    assert all(len(classes) == 1 for classes in same.values())


def test_language_model_job(spark, small, texts):
    words = {i: WORD.findall(lower(t)) for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if fold(i, 10) for w in [*own, None])  # None is the end
    total, kinds = sum(counts.values()), len(counts)
    for i, r in by_id(language_model.language_model_job(spark, small), texts).items():
        own = [counts[w] for w in [*words[i], None]]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (kinds + 1))) for c in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 10) == 0, len(own), sum(c > 0 for c in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_job(spark, small, texts):
    known = {r.lang for r in spark.read.parquet(f"{small}/documents.parquet").select("lang").distinct().collect()}
    for i, r in by_id(language.language_job(spark, small), texts).items():
        assert r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i])) and r.lang_pred in known | {"und"}


@pytest.mark.parametrize("job, folds, left_out", [(toxicity.toxicity_job, 4, 2), (quality.quality_job, 5, 0)], ids=["toxicity", "quality"])
def test_classifier_jobs(spark, small, texts, job, folds, left_out):
    for i, r in by_id(job(spark, small), texts).items():
        assert r.held_out == (fold(i, folds) == left_out) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def check_pieces(pieces: list, ids: dict[int, list[int]]) -> None:
    """Pieces cover every id of the documents once, and fill their sequences without gaps."""
    filled, covered = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and p.doc_tokens == len(ids[p.doc_id])
        filled[p.sequence_id] += p.length
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == covered[p.doc_id]
        covered[p.doc_id] += p.length
    assert max(filled.values()) <= 1024 and covered == {i: len(x) for i, x in ids.items()}


def test_packing_job(spark, small, texts):
    ids = encoded("byte_bpe_50k.json", texts, 0)
    pieces = packing.packing_job(spark, small).collect()
    check_pieces(pieces, ids)
    assert all(p.ids_crc32 == crc(ids[p.doc_id][p.start : p.start + p.length]) for p in pieces)


def test_token_files_job(spark, small, texts):
    ids, start = encoded("word_bpe_49k.json", texts, 1), 0
    for i, r in sorted(by_id(token_files.token_files_job(spark, small), texts).items()):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[i]), crc(ids[i]))
        start += len(ids[i])


def test_personal_data_job(spark, small, texts):
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    for i, r in by_id(personal_data.personal_data_job(spark, small), texts).items():
        spans = {
            kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(p, texts[i]) if counts(m[0], re.sub("[^0-9]", "", m[0]))]
            for kind, (p, counts) in rules.items()
        }
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, spans.values()))
        base = ",".join(x for own in spans.values() for x in own)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and r.spans.startswith(base)


def test_pipeline(spark, small, texts):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    kept, ids = documents, {r.doc_id for r in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small)
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == documents.columns and left and left <= ids, name
        ids = left
    leaked = {r.doc_id for r in decontamination.decontamination_job(spark, small).collect()}
    assert not ids & leaked
    assert len({lower(texts[i]) for i in ids}) == len(ids)
    check_pieces(corpus_pipeline.run(spark, small).collect(), encoded("byte_bpe_50k.json", {i: texts[i] for i in ids}, 0))


def test_pipeline_without_documents(spark, small, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
