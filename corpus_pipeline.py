"""From raw documents to packed token sequences, in five stages.

``run(spark, folder)`` takes ``<folder>/documents.parquet`` through all of them. Each stage gets the
documents that the one before has left, and its result is stored before the next one starts. Rows
without a doc_id can't be told apart and leave in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import languages, leaks, packing, sanitise, simhash
from contrail.llm.batches import unused
from contrail.llm.queries import SEQUENCE_TOKENS, table, tokenizer_file
from contrail.sources.tables import shared_scratch


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    Without any labelled document no language can be learned, and all with a letter stay.
    """
    docs = docs.where("doc_id is not null")
    model = languages.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: unused(f"_{c}", docs.columns) for c in docs.columns if c.lower() in ("lang_pred", "score")}
    found = languages.identify(docs.withColumnsRenamed(own), model).where("lang_pred <> 'und'").drop("lang_pred", "score")
    return found.withColumnsRenamed({new: c for c, new in own.items()}).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id.

    Rows that share this doc_id all stay if their texts differ; of equal ones a single row stays.
    """
    groups = simhash.near_duplicates(spark, docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = leaks.find_leaks(spark, docs, table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it replaced."""
    return sanitise.sanitise(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents' token pieces in sequences of a fixed length."""
    return packing.pack(spark, docs, tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_leaks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage; each stage's result is written to the shared folder and read again."""
    docs, at = table(spark, folder, "documents"), shared_scratch(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{at}/{k}")
        docs = spark.read.parquet(f"{at}/{k}")
    return docs
