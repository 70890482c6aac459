"""Compressed files of token ids.

Tokenized documents are written in ascending order of doc_id and packed by
a static range asymmetric numeral system (rANS): one table of token
frequencies, counted over all documents, serves every file.

Files are Parquet. Each row is a page of whole documents, and its ids are
coded in blocks that don't depend on one another. In a block the ids are
dealt to many interleaved lanes, so that a step codes one id of every lane
at once. The page lists a checkpoint for each block: where it begins, how
many ids lie before it and the checksum of its ids. So pages, and blocks of
one page, can be decoded at the same time or alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripyard.llm.encoders import tokenizer_path, word_encoder
from tripyard.llm.words import slices
from tripyard.operators.storage import read_back, write_and_read, write_table
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

END_ID = 1
# All frequencies together are 2 ** SCALE, which also bounds the vocabulary.
SCALE = 20
LOWEST = np.uint64(1 << 31)
LANES = 1024
BLOCK_IDS = 1 << 18
PAGE_IDS = 1 << 20

PAGE_TYPE = pa.schema(
    {
        "file": pa.int32(),
        "before": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "coded": pa.binary(),
        "checkpoints": pa.list_(pa.struct({"byte": pa.int64(), "ids": pa.int64(), "crc32": pa.int64()})),
    }
)
PAGE_SCHEMA = "file int, before long, n_ids long, doc_ids array<long>, sizes array<long>, coded binary, checkpoints array<struct<byte: long, ids: long, crc32: long>>"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2 ** SCALE``, none of them 0 where the
    token occurs."""
    used = counts > 0
    room = (1 << SCALE) - int(used.sum())
    scaled = np.where(used, np.maximum(1, np.floor(counts / max(1, counts.sum()) * room)), 0).astype(np.uint64)
    if used.any():
        scaled[np.argmax(scaled)] += np.uint64(1 << SCALE) - scaled.sum()
    return scaled


class RangeCoder:
    """Codes blocks of ids with fixed frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.sizes = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    @staticmethod
    def _rows(n: int) -> list[tuple[int, int]]:
        lanes = max(1, min(LANES, n // 64))
        return [(begin, min(begin + lanes, n)) for begin in range(0, n, lanes)]

    def encode(self, ids: np.ndarray) -> bytes:
        """The final state of every lane, then the words that the lanes gave
        off, in the order in which decoding takes them."""
        rows, given = self._rows(len(ids)), []
        state = np.full(rows[0][1] if rows else 0, LOWEST)
        for begin, end in reversed(rows):
            size, x = self.sizes[ids[begin:end]], state[: end - begin]
            full = x >= size << np.uint64(63 - SCALE)
            given.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            times = x // size
            state[: end - begin] = (times << np.uint64(SCALE)) + (x - times * size) + self.starts[ids[begin:end]]
        return state.astype("<u8").tobytes() + b"".join(words.astype("<u4").tobytes() for words in reversed(given))

    def decode(self, data: bytes, n: int) -> np.ndarray:
        rows, ids = self._rows(n), np.empty(n, dtype=np.uint32)
        lanes = rows[0][1] if rows else 0
        state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
        words, taken = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64), 0
        for begin, end in rows:
            x = state[: end - begin]
            slot = x & np.uint64((1 << SCALE) - 1)
            ids[begin:end] = found = self.symbols[slot.astype(np.int64)]
            x = self.sizes[found] * (x >> np.uint64(SCALE)) + slot - self.starts[found]
            low = np.flatnonzero(x < LOWEST)
            x[low] = x[low] << np.uint64(32) | words[taken : taken + len(low)]
            state[: end - begin], taken = x, taken + len(low)
        return ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids of every document, as bytes of the narrowest type that
    holds the vocabulary, and a number that keeps repeated doc_ids in order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                ids, edges = encoder.encode(batch.column(1).slice(begin, end - begin))
                ids, last = ids.astype(_id_type(encoder.size)), np.array([END_ID], _id_type(encoder.size)).tobytes()
                texts = [ids[a:b].tobytes() + last for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.record_batch([batch.column(0).slice(begin, end - begin), pa.array(texts, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary").withColumn("row", F.monotonically_increasing_id())


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def count_ids(tokenized: DataFrame, vocabulary: int) -> np.ndarray:
    """Occurrences of every token id; only these totals reach the driver."""
    kind = _id_type(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.frombuffer(ids.as_buffer(), kind)
                np.add.at(total, found, 1) if len(found) < 1000 else np.add(total, np.bincount(found, minlength=vocabulary), out=total)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = tokenized.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(vocabulary, dtype=np.int64)
    counts[[row[0] for row in rows]] = [row[1] for row in rows]
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text; more columns are
    ignored), each ended by ``END_ID``, below the new folder ``path``.

    Null and empty texts are the end id alone. Rows that repeat a doc_id are
    all written, one after the other; rows without a doc_id come first. An
    empty table gives files without pages."""
    spark, vocabulary = docs.sparkSession, word_encoder(tokenizer).size
    tokenized = write_and_read(_tokenized(docs, tokenizer), fresh_folder(spark, "tokenized"))
    frequencies, kind = scaled_frequencies(count_ids(tokenized, vocabulary)), _id_type(vocabulary)
    write_table(spark.createDataFrame([(frequencies.tolist(),)], "frequencies array<long>").coalesce(1), f"{path}/frequencies")

    def page(coder: RangeCoder, file: int, before: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        ids, coded, checkpoints, at = np.concatenate(texts), [], [], 0
        for begin in range(0, len(ids), BLOCK_IDS):
            block = ids[begin : begin + BLOCK_IDS]
            coded.append(coder.encode(block))
            checkpoints.append({"byte": at, "ids": begin, "crc32": _checksum(block)})
            at += len(coded[-1])
        row = {"file": file, "before": before, "n_ids": len(ids), "doc_ids": doc_ids, "sizes": [len(x) for x in texts], "coded": b"".join(coded), "checkpoints": checkpoints}
        return pa.RecordBatch.from_pylist([row], PAGE_TYPE)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before, held, doc_ids, texts = RangeCoder(frequencies), 0, 0, [], []
        for batch in batches:
            file = batch.column(2)[0].as_py() if len(batch) else 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_py(), kind))
                held += len(texts[-1])
                if held >= PAGE_IDS:
                    yield page(coder, file, before, doc_ids, texts)
                    before, held, doc_ids, texts = before + held, 0, [], []
        if texts:
            yield page(coder, file, before, doc_ids, texts)

    ordered = tokenized.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    write_table(ordered.select("doc_id", "ids", F.spark_partition_id()).mapInArrow(write, PAGE_SCHEMA), f"{path}/pages")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: doc_id, start (ids of all
    documents before it), n_tokens and its ids as little-endian 32-bit
    numbers. Damaged blocks raise an error."""
    pages = read_back(spark, f"{path}/pages")
    frequencies = np.array(read_back(spark, f"{path}/frequencies").first()[0])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                coded, points, n = one["coded"].as_py(), one["checkpoints"].as_py(), one["n_ids"].as_py()
                blocks = []
                for point, after in zip(points, [*points[1:], {"byte": len(coded), "ids": n}], strict=True):
                    blocks.append(coder.decode(coded[point["byte"] : after["byte"]], after["ids"] - point["ids"]))
                    if _checksum(blocks[-1]) != point["crc32"]:
                        raise ValueError(f"file {one['file']}: the block after id {one['before'].as_py() + point['ids']} is damaged")
                sizes = one["sizes"].values.to_numpy()
                edges, ids = np.cumsum([0, *sizes]), np.concatenate(blocks).astype("<u4")
                yield pa.record_batch(
                    [
                        pa.array([one["file"].as_py()] * len(sizes), pa.int32()),
                        one["doc_ids"].values,
                        pa.array(one["before"].as_py() + edges[:-1]),
                        pa.array(sizes),
                        pa.array([ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                    ],
                    names=["file", "doc_id", "place", "n_tokens", "ids"],
                )

    # One row for each file, so this window is small and fits every task.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = pages.groupBy("file").agg(F.sum("n_ids").alias("n_ids")).select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("files_before"))
    documents = pages.mapInArrow(read, "file int, doc_id long, place long, n_tokens long, ids binary")
    return documents.join(F.broadcast(files), "file").select("doc_id", (F.col("files_before") + F.col("place")).alias("start"), "n_tokens", "ids")


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents written to token files and read back: place,
    number and checksum of each document's ids."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
