"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``CELLS`` cells. Every shard owns the cells before each of its
virtual nodes, and a document belongs to the cell that its doc_id hashes
to. No shard takes more than its share of the rows: what overflows a full
shard continues clockwise to the next one with room. Shares differ by at
most one row, so the shards end up equal, and a new shard moves few
documents beyond those that it takes over.

Only row counts per cell pass through the Spark driver, where the shares
are dealt out cell by cell. Documents are placed by their rank within the
cell, so no task holds more than one cell's rows at a time.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripyard.sources.tables import read_table

CELLS = 1 << 14
VIRTUAL_NODES = 128
SHARDS = 8


def ring(shards: int) -> tuple[list[int], list[int]]:
    """Cells of all virtual nodes in order, and the shard of each. Of nodes
    in one cell the first shard's counts, so shards added later take nothing
    from it there."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(VIRTUAL_NODES):
            nodes.setdefault(zlib.crc32(f"{shard}/{node}".encode()) % CELLS, shard)
    places = sorted(nodes)
    return places, [nodes[place] for place in places]


def deal_out(counts: dict[int, int], shards: int) -> Iterable[tuple[int, int, int, int, int]]:
    """Share out each cell's rows: (cell, first rank, end rank, shard, first
    slot). Shards take rows of their own cells first, then the overflow of
    the shards before them."""
    places, owners = ring(shards)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    left = []

    def take(cell: int, rank: int, end: int, shard: int) -> int:
        taken = min(end - rank, room[shard] - used[shard])
        if taken:
            parts.append((cell, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
        return rank + taken

    parts: list[tuple[int, int, int, int, int]] = []
    for cell in sorted(counts):
        node = bisect_left(places, cell) % len(places)
        rank = take(cell, 0, counts[cell], owners[node])
        left.append((cell, rank, counts[cell], node))
    for cell, rank, end, node in left:
        while rank < end:
            node = (node + 1) % len(places)
            rank = take(cell, rank, end, owners[node])
    return parts


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; more columns are ignored):
    doc_id, size (UTF-8 bytes and one more), text_crc32, shard and slot, the
    gapless place within the shard. Null texts count as empty; rows without a
    doc_id and rows that repeat one are placed like any other."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    counts = {row.cell: row.n for row in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    parts = docs.sparkSession.createDataFrame(list(deal_out(counts, shards)), "part_cell int, first long, end long, shard int, first_slot long")
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), cell.alias("cell"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("doc_id", F.lit("rank")), "doc_id", "size", "text_crc32")) - 1
    ranked = rows.withColumn("rank", rank)
    # At most one part for each cell and each shard on top: a fixed bound.
    placed = ranked.join(F.broadcast(parts), (F.col("cell") == F.col("part_cell")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents in eight shards whose row counts differ by at
    most one (the law ``rows``)."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
