"""Ready-made corpus queries over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    byte_pairs,
    fill_middle,
    languages,
    leaks,
    main_text,
    packing,
    parsing,
    ranked,
    repeats,
    sanitise,
    simhash,
    token_files,
    url_filter,
)

SEQUENCE_TOKENS = 4096

# Hosts and path prefixes that are always taken or always left out; the longest that fits decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that the packed and written ids are for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_ranks_file() -> str:
    """The ranked byte strings that byte-level ids are for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(spark, table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language."""
    return languages.predictions(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data and the terms that disclose it."""
    return sanitise.span_report(spark, table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return packing.pack(spark, table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def neighbour_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and of the next document."""
    return parsing.compare_neighbours(table(spark, folder, "documents"))


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the written token segments."""
    return token_files.token_table(spark, table(spark, folder, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edited words."""
    return leaks.find_leaks(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length, removed bytes and spans, and the checksum of what is kept."""
    found = repeats.remove_repeats(spark, table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return main_text.extract(table(spark, folder, "pages"))


def matches_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked.best_matches(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"), 20)


def byte_level_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-level tokens, with checksums of its ids and of the text decoded from them."""
    encoded = byte_pairs.encode(table(spark, folder, "documents"), byte_ranks_file())
    ids = F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
    text = F.sha2(byte_pairs.decoded(F.col("ids"), byte_ranks_file()), 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), text.alias("decoded_sha256"))


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts and form for fill-in-the-middle training, with checksums of the output and of the text restored from it."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
