"""Preparation of a text corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before kept and
the folder of the stored tables, and returns a DataFrame. All stages but the
last return documents with their columns unchanged; the last returns the
places of the documents' tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.decontamination import drop_contaminated
from tripyard.llm.encoders import tokenizer_path
from tripyard.llm.near_duplicates import Similarity, duplicate_groups
from tripyard.llm.packing import pack_documents
from tripyard.llm.personal_data import mask_personal_data
from tripyard.llm.quality_rules import accepted
from tripyard.operators.storage import write_and_read
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts are too
    short to pass; repeated rows stay or go together."""
    return accepted(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the
    smallest doc_id: five-word shingles, similarity of at least 0.8. Rows are
    numbered and judged one by one, as a doc_id may come twice, with the same
    text or another. Rows without a doc_id stay."""
    # Whole rows are kept as one struct, so that no column can clash with the number.
    rows = write_and_read(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_id")), fresh_folder(spark, "numbered"))
    named = rows.where("doc.doc_id is not null")
    groups = duplicate_groups(named.select(F.col("row_id").alias("doc_id"), "doc.text"), Similarity(words=5, percent=80))
    members = named.select("row_id", "doc.doc_id").join(groups.select(F.col("doc_id").alias("row_id"), "component_id"), "row_id")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_id")).alias("first")).select("first.row_id")
    stay = first.unionByName(rows.where("doc.doc_id is null").select("row_id"))
    return rows.join(stay.hint("shuffle_hash"), "row_id", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark. Null and empty
    texts hold none; repeated rows stay or go together."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens. Null and
    empty texts are an end mark alone; repeated rows are packed each time."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents. Each stage's result is written
    below the shared checkpoint folder and read again by the next."""
    work, docs = fresh_folder(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{work}/{number}")
    return docs
