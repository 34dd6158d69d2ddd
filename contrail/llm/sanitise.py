"""Personal data and the terms that give it away."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import unused
from contrail.sources.tables import shared_scratch

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
# What separates words; \p{Nl} and \p{No} belong to WORD too.
BETWEEN = r"[^\p{L}\p{Nl}\p{No}]+"
DIGITS = re.compile(r"[0-9]")

# Words on each side of an entity that make its context, and the characters searched for them.
NEAR_WORDS, NEAR_CHARS = 5, 120
# A term discloses an entity if it occurs with it in so many different contexts, if this share of
# the documents with the term have the entity, and if the term tells so many bits about it.
CONTEXTS, SHARE, BITS = 3, 0.5, 4.0

SPAN = "struct<start:int,rank:int,stop:int>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's rank, end) of e-mail addresses, IP addresses, card and phone numbers.

    Per kind, leftmost matches that don't overlap; a match that fails its check is dropped. Kinds
    may overlap each other.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, free := match.end()))
        at = text.find("@", max(at + 1, free))
    if DIGITS.search(text):
        found += [(*m.span()[:1], 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGITS.findall(m[0])) <= 15]
    return sorted(found)


def folded(word: str) -> str:
    """The word in lower case, as ``terms_of`` has it."""
    return word.replace("İ", "i").lower().replace("ς", "σ")


def terms_of(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    lower = F.replace(F.lower(F.replace(text, F.lit("İ"), F.lit("i"))), F.lit("ς"), F.lit("σ"))
    return F.array_remove(F.array_distinct(F.split(lower, BETWEEN)), "")


def words_outside(text: str, spans: list[tuple[int, int, int]]) -> list[re.Match]:
    """The text's words that no span touches."""
    inside = bytearray(len(text))
    for start, _, stop in spans:
        inside[start:stop] = b"\1" * (stop - start)
    return [m for m in WORD.finditer(text) if 1 not in inside[m.start() : m.end()]]


def clues(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[dict], list[dict], list[str]]:
    """The entities of a text with their contexts, the terms that stand near them, and all its terms.

    A near term counts once for every context it stands in, any other term once for the document.
    """
    words = words_outside(text, spans)
    starts, near = [m.start() for m in words], {}
    for start, rank, stop in spans:
        before, after = bisect_left(starts, start), bisect_left(starts, stop)
        around = [m for m in words[max(0, before - NEAR_WORDS) : before] if m.start() >= start - NEAR_CHARS]
        around += [m for m in words[after : after + NEAR_WORDS] if m.end() <= stop + NEAR_CHARS]
        terms = [folded(m[0]) for m in around]
        context = int.from_bytes(hashlib.blake2b(" ".join(terms).encode(), digest_size=7).digest(), "big")
        near.setdefault(f"{KINDS[rank]}:{text[start:stop].lower()}", {})[context] = set(terms)
    entities, beside = [], []
    for entity, contexts in near.items():
        told: set[str] = set()
        for context, terms in sorted(contexts.items()):
            beside += [{"entity": entity, "term": t, "context": context, "docs": int(t not in told)} for t in sorted(terms)]
            told |= terms
        entities.append({"entity": entity, "contexts": sorted(contexts), "near": sorted(told)})
    return entities, beside, sorted({folded(m[0]) for m in words})


def detect(docs: DataFrame) -> DataFrame:
    """(entities, beside, terms) of every document with an entity, as ``clues`` finds them."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([clues(t, s) for t in frame["text"] if t and (s := base_spans(t))], columns=["entities", "beside", "terms"])

    entity, beside = "struct<entity:string,contexts:array<long>,near:array<string>>", "struct<entity:string,term:string,context:long,docs:int>"
    return docs.select(F.col("text").cast("string")).mapInPandas(run, f"entities array<{entity}>, beside array<{beside}>, terms array<string>")


def disclosing(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The terms that reveal an entity, by how many documents have them with and without it.

    The information is log2 of how much likelier the entity is in documents with the term than in
    all documents, counted over the whole corpus. Entities with too few contexts, or in so many
    documents that no term can tell enough about them, are left out before terms are counted.
    """
    total = docs.count()
    seen = found.select("terms", F.inline("entities"))
    contexts = seen.select("entity", F.explode("contexts").alias("context")).distinct().groupBy("entity").count().where(F.col("count") >= CONTEXTS)
    having = seen.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") * 2**BITS <= total)
    having = having.join(contexts, "entity", "left_semi")
    far = seen.join(having, "entity", "left_semi").select("entity", F.explode(F.array_except("terms", "near")).alias("term"), F.col("contexts")[0].alias("context"), F.lit(1).alias("docs"))
    together = far.union(found.select(F.inline("beside")).join(having, "entity", "left_semi").select(far.columns))
    together = together.groupBy("entity", "term", "context").agg(F.sum("docs").alias("docs"))
    together = together.groupBy("entity", "term").agg(F.sum("docs").alias("both"), F.count("*").alias("contexts")).where(F.col("contexts") >= CONTEXTS)
    with_term = docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    known = together.join(with_term, "term").join(having, "entity")
    share = F.col("both") / F.col("with_term")
    bits = F.log2(share * total / F.col("with_entity"))
    return known.where((share >= SHARE) & (bits >= BITS)).select("term").distinct()


def with_terms(spark: SparkSession, docs: DataFrame, column: str = "_terms") -> DataFrame:
    """The documents with a new ``column``: which of their words disclose an entity, of this or another document."""
    at = shared_scratch(spark, "personal")
    detect(docs).write.parquet(f"{at}/found")
    disclosing(docs, spark.read.parquet(f"{at}/found")).write.parquet(f"{at}/terms")
    words = docs.select("doc_id", F.explode(terms_of(F.col("text"))).alias("term"))
    held = words.join(spark.read.parquet(f"{at}/terms"), "term", "left_semi").groupBy("doc_id").agg(F.collect_set("term").alias(column))
    held.write.parquet(f"{at}/held")
    return docs.join(spark.read.parquet(f"{at}/held"), "doc_id", "left")


def term_spans(text: str, spans: list[tuple[int, int, int]], terms: Iterable[str] | None) -> list[tuple[int, int, int]]:
    """Every place of the terms in a text, outside the given spans."""
    known = set() if terms is None else set(terms)
    return [(m.start(), 4, m.end()) for m in words_outside(text, spans) if folded(m[0]) in known] if known else []


def joined(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` by start and then kind, comma-separated."""
    kind = lambda s: F.element_at(F.lit(list(KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans): entities by their form, and these with all places of disclosing terms.

    Null text counts as empty; rows without a doc_id are left out.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            base = [base_spans(t) for t in texts]
            spans = [sorted(s + term_spans(t, s, terms)) for t, s, terms in zip(texts, base, frame["_terms"], strict=True)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "base": base, "spans": spans})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return with_terms(spark, rows).select("doc_id", "text", "_terms").mapInPandas(run, f"doc_id long, base array<{SPAN}>, spans array<{SPAN}>")


def span_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: entities of each kind, a digest of their spans, and all spans as text."""
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return personal_data(spark, docs).select(
        "doc_id",
        *(count(k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def mask(text: str, spans: list) -> str:
    """The text with every span, or run of overlapping spans, replaced by its kind."""
    out, at = [], 0
    for start, rank, stop in sorted(map(tuple, spans)):
        if start >= at:
            out += [text[at:start], f"[{KINDS[rank].upper()}]"]
        at = max(at, stop)
    return "".join([*out, text[at:]])


def sanitise(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing terms replaced by their kinds.

    A disclosing term is replaced wherever it stands, also in documents without the entity.
    Columns stay as they are, ``n_chars`` follows the new text. Rows without a doc_id are left out.
    """

    @F.pandas_udf("string")
    def masked(text: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([t and mask(t, (s := base_spans(t)) + term_spans(t, s, held)) for t, held in zip(text, terms, strict=True)], dtype=object)

    terms, new = unused("_terms", docs.columns), unused("_masked", docs.columns)
    held = with_terms(spark, docs.where("doc_id is not null"), terms).withColumn(new, masked("text", terms))
    if "n_chars" in docs.columns:
        same = F.col(new).eqNullSafe(F.col("text"))
        held = held.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length(new)).cast(docs.schema["n_chars"].dataType))
    return held.withColumn("text", F.col(new)).select(docs.columns)
