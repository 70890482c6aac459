"""Packing of tokenized documents into training sequences of fixed length.

Documents are tokenized once and cut into pieces that fit a sequence. The
pieces are then packed in rounds:

* Pieces are dealt into groups of about ``GROUP`` pieces, and each group is
  packed best-fit, largest piece first. Best fit leaves at most one
  sequence of a group half empty or more.
* That sequence and the emptiest others of a group (enough to take in what
  the neighbouring groups have left) become the items of the next round,
  where ``FAN_IN`` groups meet; everything else is final. Rounds go on until
  one group remains, which never holds more than a few hundred items.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.encoders import tokenizer_path, word_encoder
from tripyard.llm.words import slices
from tripyard.operators.storage import write_and_read
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
GROUP = 50_000
FAN_IN = 8


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: the largest first, each into the fullest
    open bin that still takes it."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, made = 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            open_rooms |= 1 << (room - size)
    return bins, offsets


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Token pieces of every document (doc_id, text): piece number, start in
    the document's ids, length and the CRC-32 of the ids as little-endian
    32-bit numbers. A separator ends each document; only documents longer
    than ``capacity`` are cut, and all but their first piece are full."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end_mark = word_encoder(tokenizer), SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                found, edges = encoder.encode(batch.column(1).slice(begin, end - begin))
                found = found.astype("<u4")
                for row in range(begin, end):
                    ids = found[edges[row - begin] : edges[row - begin + 1]].tobytes() + end_mark
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        length = (total - start - 1) % capacity + 1 if piece == 0 else capacity
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(length)
                        sums.append(zlib.crc32(ids[4 * start : 4 * (start + length)]))
                        start, piece = start + length, piece + 1
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _pack_groups(pieces: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Pack each group of pieces; adds bin, offset and the bin's fill."""

    def pack(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        fill = np.bincount(bins, weights=sizes).astype(np.int64)
        own = (table["group"][0].as_py() << 32) + bins
        columns = {"bin": pa.array(own), "offset": pa.array(offsets), "fill": pa.array(fill[bins])}
        for name, column in columns.items():
            table = table.append_column(name, column)
        return table

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return grouped.groupBy("group").applyInArrow(pack, f"{_ddl(pieces)}, group long, bin long, offset long, fill long")


def _ddl(table: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in table.dtypes)


def _merge_round(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack what ``FAN_IN`` neighbouring groups have passed on. ``bins`` holds
    bin, the sequence (``root``) it lies in, its place there (``shift``), the
    fill of the root and the group; the result tells which roots go on."""

    def merge(table: pa.Table) -> pa.Table:
        roots, first, at = np.unique(table["root"].to_numpy(), return_index=True, return_inverse=True)
        sizes = table["fill"].to_numpy()[first]
        into, offsets = best_fit(sizes, capacity)
        fill = np.bincount(into, weights=sizes).astype(np.int64)
        name = np.zeros(len(fill), dtype=np.int64)
        name[into[::-1]] = roots[::-1]
        goes_on = np.zeros(len(fill), dtype=bool)
        goes_on[np.argsort(fill, kind="stable")[: FAN_IN + 1]] = True
        return pa.table(
            {
                "bin": table["bin"],
                "root": pa.array(name[into][at]),
                "shift": pa.array(table["shift"].to_numpy() + offsets[at]),
                "fill": pa.array(fill[into][at]),
                "group": table["group"],
                "goes_on": pa.array(goes_on[into][at]),
            }
        )

    return bins.groupBy("group").applyInArrow(merge, "bin long, root long, shift long, fill long, group long, goes_on boolean")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every row of ``docs`` (doc_id, text; more columns
    are ignored): doc_id, piece, start, length, ids_crc32, and its place
    ``sequence_id`` and ``offset``. Sequences are filled without gaps from 0.
    Null and empty texts are the separator alone; repeated rows are packed as
    often as they occur; an empty table gives no rows."""
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "packing")
    pieces = write_and_read(document_pieces(docs, tokenizer, capacity), f"{folder}/pieces")
    groups = max(1, pieces.count() // GROUP)
    packed = write_and_read(_pack_groups(pieces, groups, capacity), f"{folder}/groups")
    moved = packed.select("bin", F.col("bin").alias("root"), F.lit(0).cast("long").alias("shift"), "fill", "group").where(F.lit(False))
    if groups > 1:
        # The emptiest sequences of each group, found per group without a sort of all.
        emptiest = packed.where(F.col("fill") < capacity)
        emptiest = emptiest.groupBy("group").agg(F.array_sort(F.collect_set(F.struct("fill", "bin"))).alias("bins"))
        passed = emptiest.select("group", F.explode(F.slice("bins", 1, FAN_IN + 1)).alias("b")).select(
            F.col("b.bin").alias("bin"), F.col("b.bin").alias("root"), F.lit(0).cast("long").alias("shift"), "b.fill", "group"
        )
        level = 0
        while groups > 1:
            groups, level = -(-groups // FAN_IN), level + 1
            merged = _merge_round(passed.withColumn("group", F.floor(F.col("group") / FAN_IN)), capacity)
            merged = write_and_read(merged, f"{folder}/round-{level}")
            moved = moved.unionByName(merged.where(~F.col("goes_on") | F.lit(groups == 1)).drop("goes_on"))
            passed = merged.where("goes_on").drop("goes_on")
    place = moved.select("bin", "root", "shift")
    return packed.join(place, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("root", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
