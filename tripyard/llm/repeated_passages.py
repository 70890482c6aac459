"""Removal of long passages that already occur in an earlier document.

A passage is repeated if ``length`` consecutive words of it also stand in a
document with a smaller doc_id. Repeats are found by seed and extend:

* Seeds: winnowing picks one anchor (the least hash of ``seed`` consecutive
  words) for every window of ``length`` words, so equal windows always have
  equal anchors. Anchors that only one document holds are ruled out.
* Extension: around the other anchors, the windows that the anchor stands
  for are extended to their full length and compared by fingerprint; the
  smallest doc_id of each keeps it.
* Overlapping repeated windows merge into maximal repeats, whose words go.

Documents are told which anchors and windows are theirs alone, never which
others share them, so a passage in a third of all documents makes no large
group anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.words import Words, mix, sequence_hashes, slices, words_of
from tripyard.operators.storage import write_and_read
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

LENGTH = 50
SEED = 10


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each value and the ``width`` - 1 after it."""
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        if len(least) <= step:
            break
        ahead = least.copy()
        np.minimum(least[:-step], least[step:], out=ahead[:-step])
        least, have = ahead, have + step
    return least


def _anchors(words: Words, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window starting at each word, and which words start one."""
    return _sliding_least(sequence_hashes(words.hashes, seed), length - seed + 1), words.sequence_starts(length)


def _with_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row of each; null lists are empty."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(column)), sizes)


def _in_row(values: np.ndarray, rows: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether each value stands in the list of its row."""
    listed, owner = _with_rows(column)
    return np.isin(values ^ mix(rows.astype(np.uint64)), listed ^ mix(owner.astype(np.uint64)))


def document_anchors(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """The distinct neighbouring anchors of each document."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for begin, end in slices(batch.column(1)):
                words = words_of(batch.column(1).slice(begin, end - begin))
                anchors, starts = _anchors(words, length, seed)
                anchors, rows = anchors[starts], words.rows()[starts]
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                yield pa.record_batch([pa.array(anchors[new].view(np.int64)), pa.array(ids[begin:end][rows[new]])], names=["anchor", "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(pick, "anchor long, doc_id long")


def _only_holder(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last").drop("last")


def _shared_windows(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """Fingerprints of the windows around anchors that documents share."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                words = words_of(part.column(1))
                anchors, starts = _anchors(words, length, seed)
                rows = words.rows()
                open_ = starts & ~_in_row(anchors, rows, part.column(2))
                windows = sequence_hashes(words.hashes, length)[open_]
                yield pa.record_batch([pa.array(windows.view(np.int64)), pa.array(ids[begin:end][rows[open_]].astype(np.int64))], names=["window", "doc_id"])

    return texts.where("doc_id is not null").mapInArrow(extend, "window long, doc_id long")


def _join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    rows = words.rows()[kept]
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[words.starts[kept]] = 1
    edge[words.ends[kept]] -= 1
    chosen = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    spaces = words.ends[kept][:-1][rows[1:] == rows[:-1]]
    chosen[spaces] = True
    data = words.data.copy()
    data[spaces] = 0x20
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(chosen, out=before[1:])
    return pa.LargeStringArray.from_buffers(len(words.offsets) - 1, pa.py_buffer(before[words.offsets]), pa.py_buffer(data[chosen])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; more columns are ignored):
    doc_id, n_words, n_removed and kept_text, the words that stay joined by
    single spaces.

    Null texts count as empty. Repeats inside one document, or between rows
    with the same doc_id, stay. Rows without a doc_id lose nothing and cost
    others nothing. Word sequences are equal if their 64-bit hashes are.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "repeated-passages")
    sole = _only_holder(document_anchors(docs, length, seed), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("own_anchors"))
    sole = write_and_read(sole, f"{folder}/own-anchors")
    texts = docs.select("doc_id", "text").join(sole.hint("shuffle_hash"), "doc_id", "left")
    first = _shared_windows(texts, length, seed).groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    first = first.groupBy("doc_id").agg(F.collect_list("window").alias("own_windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                words, known = words_of(part.column(1)), part.column(0).is_valid().to_numpy(zero_copy_only=False)
                anchors, starts = _anchors(words, length, seed)
                rows = words.rows()
                at = np.flatnonzero(starts & known[rows] & ~_in_row(anchors, rows, part.column(2)))
                windows = sequence_hashes(words.hashes, length)[at]
                at = at[~_in_row(windows, rows[at], part.column(3))]
                cover = np.zeros(len(rows) + 1, dtype=np.int32)
                cover[at] += 1
                cover[at + length] -= 1
                kept = np.cumsum(cover[:-1]) == 0
                gone = np.bincount(rows[~kept], minlength=end - begin)
                yield pa.record_batch(
                    [part.column(0), pa.array(words.counts(), pa.int64()), pa.array(gone, pa.int64()), _join_words(words, kept)],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return texts.join(first.hint("shuffle_hash"), "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents without passages of 50 words or more that an
    earlier document holds; the kept words are given by their SHA-256."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
