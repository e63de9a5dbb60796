"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Other terms can disclose them too: a name that the corpus only
shows beside one phone number is as good as that number. What a term t leaves
unknown of a protected value e is its information content IC(e|t) = -log2 P(e|t),
with the probability from how often the corpus shows e beside t. A term seen in
few texts may stand there by chance, so the lower end of the probability's
confidence interval counts. One text is never enough, two are, whatever the size
of the corpus. Terms that leave few bits unknown are generalised, those that leave
next to nothing removed.

All of it is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import body, read, stored

#: A match starts where its run of characters starts, or where the last match
#: ended; so a long run is read once, not once for each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_WORD = r"[^\p{L}\p{N}]+"
#: Characters on either side of a value in which terms count as standing beside it.
BESIDE = 80
#: Squared normal quantile of the one-sided confidence of 95 % in how often a term stands beside a value.
CONFIDENCE = 1.645**2
#: Bits of a value that a term leaves unknown at most: after one text they are 1.9, after two 1.2, after seven 0.5.
GENERALISED, REMOVED = 1.5, 0.5
#: Bits that it must tell, so that a value found everywhere makes no term disclosing.
LEAST_TOLD = 1.0
#: Up to so many rows a table of terms is sent to all executors; beyond, it is joined by a shuffle.
BROADCAST_ROWS = 500_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True when the card number's check digit is right."""
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = digits.substr(place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_CHECKS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    # kind: pattern, what every text with a match contains, whether a match counts
    "email": (EMAIL, "@", lambda v: F.lit(True)),
    "ip": (IP, ".", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": (CARD, "", lambda v: F.when(F.length(_digits(v)).between(13, 19), _luhn(v)).otherwise(False)),
    "phone": (PHONE, "+", lambda v: F.length(_digits(v)).between(9, 15)),
}
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def located(text: Column, pattern: Column, matches: Column, kind: str) -> Column:
    """Spans of all ``matches`` of ``pattern``, from the lengths of what stands between them."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state.at + F.length(pair["0"])
        end = (begin + F.length(pair["1"])).alias("end")
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end, pair["1"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    return F.aggregate(F.arrays_zip(between.alias("0"), matches.alias("1")), start, add, lambda s: s.spans)


def _where(spans: Column, counts: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda span: counts(span.value))


def protected_values(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: kind, start, end (in characters, end exclusive) and value, by kind and start."""
    text = F.col("text")
    digits = text.rlike("[0-9]")
    for kind, (pattern, sign, _) in _CHECKS.items():
        possible = text.contains(sign) if kind == "email" else digits & text.contains(sign)
        found = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        documents = documents.withColumn(f"_{kind}", found)
    spans = []
    for kind, (pattern, _, counts) in _CHECKS.items():
        matches = F.col(f"_{kind}")
        places = located(text, F.lit(pattern), matches, kind)
        spans.append(F.when(F.size(matches) > 0, _where(places, counts)).otherwise(F.array().cast(_SPANS)))
    return documents.withColumn("spans", F.concat(*spans)).drop(*(f"_{k}" for k in KINDS))


def terms(text: Column) -> Column:
    """The different terms of a text: runs of letters and digits, in lower case, of at least three."""
    return F.filter(F.array_distinct(F.split(F.lower(text), _WORD)), lambda t: F.length(t) >= 3)


def _near(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def surely(part: Column, whole: Column) -> Column:
    """The share of ``part`` in ``whole``, as low as it may be given so few cases (Wilson's interval)."""
    share, doubt = part / whole, F.lit(CONFIDENCE) / whole
    return (share + doubt / 2 - F.sqrt(doubt * share * (1 - share) + doubt * doubt / 4)) / (1 + doubt)


def disclosing_terms(documents: DataFrame, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The terms that disclose a protected value (term, unknown), and where they occur (also with key).

    ``unknown`` is the fewest bits that a term leaves unknown of any value.

    ``documents`` has key and text; ``values`` has key, text and spans. All
    counts are of different texts, so that copies of a text neither hide a name
    nor make its rare words look like one.
    """
    span, text_hash = F.col("span"), F.col("key.text_hash").alias("text_hash")
    left = F.col("text").substr(F.greatest(span.start - BESIDE, F.lit(0)) + 1, F.least(span.start, F.lit(BESIDE)))
    right = F.col("text").substr(span.end + 1, F.lit(BESIDE))
    beside = values.select(text_hash, "text", F.explode("spans").alias("span")).select(
        "text_hash", F.concat_ws(":", span.kind, F.lower(span.value)).alias("value"), F.concat_ws(" ", left, right).alias("beside")
    )
    beside = stored(beside.distinct(), "personal-surroundings")
    seen = beside.select("value", "text_hash").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("value_seen"))
    together = beside.select("value", "text_hash", F.explode(terms(F.col("beside"))).alias("term")).distinct()
    together = together.groupBy("value", "term").agg(F.count(F.lit(1)).alias("together"))
    together = stored(together.join(seen, "value"), "personal-together")
    candidates = stored(together.select("term").distinct(), "personal-candidates")
    rows = stored(documents.groupBy(text_hash).agg(F.count(F.lit(1)).alias("copies")), "personal-texts")
    total = F.lit(rows.count())
    # each of n copies counts as 1/n, which saves sorting the texts themselves
    part = (1 / F.coalesce("copies", F.lit(1))).alias("part")
    weighed = documents.select(text_hash, "text").join(_near(rows.where("copies > 1")), "text_hash", "left")
    weighed = weighed.select(part, F.explode(terms(F.col("text"))).alias("term")).join(_near(candidates), "term")
    term_seen = weighed.groupBy("term").agg(F.round(F.sum("part")).alias("term_seen"))
    unknown = -F.log2(surely(F.least("together", "term_seen"), F.col("term_seen")))  # IC(e|t)
    content = F.log2(total / F.col("value_seen"))  # IC(e)
    telling = together.join(term_seen, "term").select("term", unknown.alias("unknown"), content.alias("content"))
    telling = telling.where((F.col("unknown") <= GENERALISED) & (F.col("content") - F.col("unknown") >= LEAST_TOLD))
    chosen = stored(telling.groupBy("term").agg(F.min("unknown").alias("unknown")), "personal-terms")
    everywhere = documents.select("key", F.explode(terms(F.col("text"))).alias("term"))
    return chosen, everywhere.join(_near(chosen), "term")


def _replacement(span: Column) -> Column:
    """What stands for a span: its kind, a term's sort if it is generalised, nothing if it is removed."""
    sort = F.when(span.value.rlike("^[0-9]+$"), "[number]").when(span.value.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
    return F.when(span.kind == "removed", "").when(span.kind == "generalised", sort).otherwise(F.concat(F.lit("["), span.kind, F.lit("]")))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with all spans replaced; of overlapping ones, the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        before = text.substr(state.at + 1, span.start - state.at)
        grown = F.struct(span.end.alias("at"), F.concat(state.out, before, _replacement(span)).alias("out"))
        return F.when(span.start >= state.at, grown).otherwise(state)

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.end, s.kind, s.value)))
    return F.aggregate(by_place, start, add, lambda s: F.concat(s.out, text.substr(s.at + 1, F.length(text))))


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash and spans (kind, start, end, value).

    Spans of the kinds email, ip, card and phone come first, each kind in the
    order of the text, then ``generalised`` and ``removed`` terms. Places
    count characters, from 0, the end exclusive. A null text counts as empty
    and has no spans; rows that repeat a document each get their own row.
    ``text_hash`` is ``xxhash64`` of the text, which tells apart rows that share
    a ``doc_id``. Other columns are ignored.
    """
    texts = documents.select("doc_id", body().alias("text"))
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = protected_values(texts.withColumn("key", key))
    spans = stored(found.select("key", "spans"), "personal-spans")
    with_values = found.where(F.size("spans") > 0).select("key", "text", "spans")
    _, places = disclosing_terms(texts.withColumn("key", key), with_values)
    per_text = places.groupBy("key").agg(
        F.array_join(F.collect_set(F.when(F.col("unknown") > REMOVED, F.col("term"))), "|").alias("generalised"),
        F.array_join(F.collect_set(F.when(F.col("unknown") <= REMOVED, F.col("term"))), "|").alias("removed"),
    )
    per_text = stored(per_text, "personal-disclosing")
    disclosing = texts.withColumn("key", key).join(_near(per_text), "key")
    for kind in ("generalised", "removed"):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col(kind), F.lit(r")(?![\p{L}\p{N}])"))
        matches = F.regexp_extract_all("text", pattern, F.lit(0))
        places_of = located(F.col("text"), pattern, matches, kind)
        disclosing = disclosing.withColumn(f"{kind}_spans", F.when(F.col(kind) != "", places_of).otherwise(F.array().cast(_SPANS)))
    more = disclosing.select("key", F.concat("generalised_spans", "removed_spans").alias("more")).distinct()

    def apart(term: Column) -> Column:
        return ~F.exists("spans", lambda span: (span.start < term.end) & (term.start < span.end))

    outside = F.filter(F.coalesce("more", F.array().cast(_SPANS)), apart)  # the parts of a value go with it
    return (
        spans.join(more, "key", "left")
        .select("key", F.concat("spans", outside).alias("spans"))
        .select(F.col("key.doc_id").alias("doc_id"), "spans", F.col("key.text_hash").alias("text_hash"))
    )


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with all personal data and disclosing terms replaced in ``text``."""
    found = personal_data(documents).distinct().select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64(body()) == F.col("_text_hash"))
    clean = F.when(F.col("text").isNotNull(), sanitised(F.col("text"), F.col("_spans"))).alias("text")
    joined = documents.join(found, same)
    return joined.select(*(clean if c.lower() == "text" else F.col(f"`{c}`") for c in documents.columns))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents of a folder: counts by kind, and the places of all spans as text.

    ``base_sha256`` is the SHA-256 of the spans found by their form, written as
    kind:start:end and joined with commas; ``spans`` writes all spans so.
    """
    found = personal_data(read(spark, tables_dir, "documents"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = _of_kinds(*KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
