"""Near-duplicate documents by MinHash signatures.

1. Every document is reduced to the set of its word shingles and the minima
   of many universal hash functions over that set. Documents with equal
   sets are one text from here on.
2. Minima are banded: texts that agree on all minima of a band may be
   similar. Texts joined by such candidates form a family.
3. Inside families, signatures screen the pairs and the full sets confirm
   them. A family larger than a block is compared block by block, so no
   task holds it whole, and only links that join something are emitted.
4. Connected components of the confirmed links are the duplicate groups.

The number of bands follows from the threshold, so that a pair exactly at
the threshold is missed with a probability of at most ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.words import list_column, mix, sequence_hashes, slices, words_of
from tripyard.operators.storage import write_and_read
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

BAND_ROWS = 7
MISS = 1e-5
# Texts compared at once; larger families are cut into blocks of this size.
BLOCK = 1000
# Five standard deviations of a similarity estimated from 200 minima.
ESTIMATE_MARGIN = 0.15


@dataclass(frozen=True)
class Similarity:
    """Two documents are linked if ``100 * shared >= percent * union`` holds
    for their sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    @property
    def bands(self) -> int:
        return math.ceil(math.log(MISS) / math.log(1 - (self.percent / 100) ** BAND_ROWS))


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z read as a-z. A text
    shorter than a shingle has its whole word sequence as the only one."""
    words = words_of(texts, lower=True)
    hashes = sequence_hashes(words.hashes, length)
    out = []
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - begin >= length:
            out.append(np.unique(hashes[begin : end - length + 1]))
        else:
            out.append(sequence_hashes(words.hashes[begin:end], end - begin)[:1] if end > begin else hashes[:0])
    return out


def _functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    drawn = mix(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    return drawn[::2] | np.uint32(1), drawn[1::2]


def signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """Minimum of each universal hash function over a shingle set."""
    factor, shift = _functions(bands)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factor), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (low[at : at + 1024, None] * factor + shift).min(axis=0), out=least)
    return least


def sketches(docs: DataFrame, similar: Similarity) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit fingerprint of the shingle set
    (``set_a``, ``set_b``) and one key for each band (none for empty sets)."""
    length, bands = similar.words, similar.bands

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(begin, end - begin), length)
                minima = np.array([signature(s, bands) for s in sets if len(s)], dtype=np.uint64).reshape(-1, bands, BAND_ROWS)
                keys = np.zeros(minima.shape[:2], dtype=np.uint64)
                for row in range(BAND_ROWS):
                    keys = mix(keys + minima[:, :, row] + np.uint64(row + 1))
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
                sizes = np.array([len(s) for s in sets])
                yield pa.record_batch(
                    [
                        batch.column(0).slice(begin, end - begin),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                        list_column(keys.ravel().view(np.int64), np.where(sizes > 0, bands, 0)),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def candidate_links(texts: DataFrame) -> DataFrame:
    """Link each text to the smallest doc_id that shares a band with it."""
    rows = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    return rows.join(shared.select("band", "least"), "band").where("doc_id > least").select("doc_id", "least").distinct()


def _block_links(ids: np.ndarray, sets: list[np.ndarray], similar: Similarity) -> list[tuple[int, int]]:
    """A spanning forest of the confirmed links between some texts."""
    signatures = np.array([signature(s, similar.bands) for s in sets])
    agree = np.zeros((len(ids), len(ids)), dtype=np.uint16)
    for column in signatures.T:
        agree += column[:, None] == column
    close = np.triu(agree >= (similar.percent / 100 - ESTIMATE_MARGIN) * signatures.shape[1], 1)
    used = np.flatnonzero(close.any(axis=0) | close.any(axis=1))
    if not len(used):
        return []
    sizes = np.array([len(sets[i]) for i in used])
    shingles, column, times = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    row, place = np.repeat(np.arange(len(used)), sizes), np.cumsum(times > 1) - 1
    row, column = row[times[column] > 1], place[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(used), len(used)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        held = np.zeros((len(used), 4096), dtype=np.float32)
        held[row[part], column[part] - low] = 1
        shared += held @ held.T
    union = sizes[:, None] + sizes - shared
    linked = close[np.ix_(used, used)] & (100 * shared >= similar.percent * union)
    root = list(range(len(used)))

    def find(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    forest = []
    for i, j in np.argwhere(linked):
        a, b = find(i), find(j)
        if a != b:
            root[b] = a
            forest.append((int(ids[used[i]]), int(ids[used[j]])))
    return forest


def confirmed_links(docs: DataFrame, families: DataFrame, similar: Similarity) -> DataFrame:
    """Links between texts of one family whose full sets are similar enough.
    ``families`` holds doc_id and family of every text that has candidates."""
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j"))))
    placed = families.join(sizes, "family").withColumn("own", own).select("doc_id", "family", meets.alias("pair"))
    tasks = max(1, placed.count() // BLOCK)
    work = docs.select("doc_id", "text").join(placed.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "text", F.xxhash64("family", "pair").alias("work"), F.pmod(F.xxhash64("family", "pair"), F.lit(tasks)).alias("task")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("work").combine_chunks()
        ids, keys = table["doc_id"].to_numpy(), table["work"].to_numpy()
        texts = table["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        sets = [s for begin, end in slices(texts) for s in shingle_sets(texts.slice(begin, end - begin), similar.words)]
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        found = [link for a, b in zip(edges[:-1], edges[1:], strict=True) for link in _block_links(ids[a:b], sets[a:b], similar)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return work.groupBy("task").applyInArrow(compare, "a long, b long")


def duplicate_groups(docs: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; more columns are ignored):
    doc_id, n_shingles, component_id (smallest doc_id reachable over links)
    and kept (whether the document is that smallest one).

    Empty and null texts have no shingles and link with nothing. Rows that
    repeat a doc_id share one component. Rows without a doc_id take no part:
    their component_id is null and they are kept.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "near-duplicates")
    rows = write_and_read(sketches(docs, similar), f"{folder}/sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    known = rows.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy(*sets).agg(F.min("doc_id").alias("first_id"))
    texts = known.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    families = connected_components(candidate_links(texts)).toDF("doc_id", "family")
    families = families.unionByName(families.select(F.col("family").alias("doc_id"), "family").distinct())
    links = confirmed_links(docs, families, similar)
    # Rows that repeat a doc_id with another text tie both texts together.
    same_id = known.join(first, sets).where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links.unionByName(same_id)).toDF("doc_id", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: three-word shingles,
    similarity of at least 0.85."""
    return duplicate_groups(read_table(spark, folder, "documents"), Similarity(words=3, percent=85))
