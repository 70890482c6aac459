"""Exact token counts at every word of a text, computed once.

The count up to a word is the count up to the word before plus the tokens
of the word itself, so one pass gives the count of every prefix that ends
with a word. Stored with the document, the counts tell how many tokens a
text has, how much of it fits into a budget and where to truncate it,
without encoding anything again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.encoders import sentencepiece_counter, tokenizer_path
from tripyard.llm.words import list_column, slices, text_buffer
from tripyard.sources.tables import read_table

TOKEN_LIMIT = 4096


def prefix_token_counts(docs: DataFrame, model: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; more columns are ignored):
    doc_id, n_bytes (UTF-8) and prefix_tokens, the token count of the text
    up to the end of each space-separated word. ``model`` is the path of a
    sentencepiece model. Null and empty texts have no bytes and no prefixes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = sentencepiece_counter(model)
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                counts = counter.prefix_counts(part.column(1).fill_null("").to_pylist())
                values = np.concatenate(counts) if counts else np.zeros(0, np.int32)
                sizes = np.diff(text_buffer(part.column(1))[1])
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), list_column(values, np.array([len(c) for c in counts]))], names=["doc_id", "n_bytes", "prefix_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def words_within(budget: int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """How many leading words of the text fit into ``budget`` tokens."""
    return F.size(F.filter(prefix_tokens, lambda tokens: tokens <= budget))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds
    ``TOKEN_LIMIT`` tokens."""
    counts = prefix_token_counts(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", total_tokens().alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
