"""Ordered computations within groups that survive a hot group.

Running totals, row numbers, previous/next values and moving averages are
usually window functions partitioned by the group. If one group holds a
third of all rows, that window runs in one task. Here each group is cut
into day chunks of its ordering timestamp: windows run per (group, day),
per-chunk counts and sums are turned into offsets on the much smaller
(group, day) table, and the offsets join back. Neighbouring rows are
fetched by joining on (group, position), a key with no repeats.

Groups are keyed by two plain columns, ``group IS NULL`` and the group
with NULL replaced by a filler value, so a NULL group is a group of its
own while the joins stay plain equi-joins on primitive columns: the join
back on (group key, day) then reuses the hash partitioning of the chunk
windows instead of shuffling the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEY = ["_gnull", "_gval"]
# Chunk of rows whose ordering time is NULL; it sorts before every other.
NULL_CHUNK = "0001-01-01 00:00:00"
CHUNK_UNITS = ("day", "hour")


def _chunk(ts: str, unit: str = "day"):
    """The chunk of a row: its day (or hour) of ``ts``, zone-free. A finer
    unit splits a group that is hot even within one day."""
    if unit not in CHUNK_UNITS:
        raise ValueError(f"chunk unit must be one of {CHUNK_UNITS}")
    start = F.date_trunc(unit, F.col(ts)).cast("timestamp_ntz")
    return F.coalesce(start, F.lit(NULL_CHUNK).cast("timestamp_ntz"))


def _with_group_key(df: DataFrame, group: str) -> DataFrame:
    if all(c in df.columns for c in GROUP_KEY):
        return df
    dtype = dict(df.dtypes)[group]
    filler = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
    return df.withColumn("_gnull", F.col(group).isNull()).withColumn("_gval", F.coalesce(F.col(group), filler))


def with_positions(
    df: DataFrame,
    group: str,
    ts: str,
    tiebreak: str,
    value: str | None = None,
    position: str = "_pos",
    rows_prefix: str = "_rows_prefix",
    range_prefix: str = "_range_prefix",
    chunk: str = "day",
) -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by
    ``ts`` then ``tiebreak``. With ``value``, also add the running sum of
    ``value`` over rows up to this one (``rows_prefix``) and over rows with
    ``ts`` at or before this one's (``range_prefix``, equal times share).
    The output keeps the group key columns ``_gnull``, ``_gval`` for later joins.
    ``chunk`` is the cut, "day" or "hour"."""
    chunked = _with_group_key(df, group).withColumn("_chunk", _chunk(ts, chunk))
    rows_w = Window.partitionBy(*GROUP_KEY, "_chunk").orderBy(
        F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()
    )
    range_w = Window.partitionBy(*GROUP_KEY, "_chunk").orderBy(F.col(ts).asc_nulls_first())
    local = chunked.withColumn("_local_pos", F.row_number().over(rows_w))
    stats = [F.count(F.lit(1)).alias("_chunk_rows")]
    if value is not None:
        local = local.withColumn(
            "_local_rows_sum", F.sum(value).over(rows_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ).withColumn("_local_range_sum", F.sum(value).over(range_w))
        stats.append(F.sum(value).alias("_chunk_sum"))
    before = Window.partitionBy(*GROUP_KEY).orderBy(F.col("_chunk").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunked.groupBy(*GROUP_KEY, "_chunk").agg(*stats)
    offset_cols = [F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)).alias("_pos_offset")]
    if value is not None:
        offset_cols.append(F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0)).alias("_sum_offset"))
    offsets = offsets.select(*GROUP_KEY, "_chunk", *offset_cols)
    joined = local.join(offsets, [*GROUP_KEY, "_chunk"], "inner")
    out = joined.withColumn(position, (F.col("_pos_offset") + F.col("_local_pos")).cast("bigint"))
    if value is not None:
        out = out.withColumn(rows_prefix, F.col("_sum_offset") + F.col("_local_rows_sum")).withColumn(
            range_prefix, F.col("_sum_offset") + F.col("_local_range_sum")
        )
    return out.drop("_chunk", "_local_pos", "_local_rows_sum", "_local_range_sum", "_pos_offset", "_sum_offset")


def value_at_offset(
    df: DataFrame, group: str, position: str, value: str, offset: int, alias: str
) -> DataFrame:
    """Add ``alias``: ``value`` of the row ``offset`` places later in the same
    group (negative for earlier), NULL past either end."""
    keyed = _with_group_key(df, group)
    other = keyed.select(
        *GROUP_KEY, (F.col(position) - F.lit(offset)).alias(position), F.col(value).alias(alias)
    )
    return keyed.join(other, [*GROUP_KEY, position], "left")


def with_trailing_sum(df: DataFrame, group: str, ts: str, tiebreak: str, value: str, n: int, total: str, rows: str, chunk: str = "day") -> DataFrame:
    """Add the sum of ``value`` over this row and up to ``n`` - 1 rows before
    it in its group (``total``), and the number of these rows (``rows``).

    A window sums inside each (group, day) chunk. What the first rows of a
    chunk lack is carried over: each chunk passes on its last n - 1 values, and
    the few lists before a chunk hold all that it can need."""
    chunked = _with_group_key(df, group).withColumn("_chunk", _chunk(ts, chunk))
    own = Window.partitionBy(*GROUP_KEY, "_chunk")
    ordered = own.orderBy(F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
    local = chunked.withColumn("_lpos", F.row_number().over(ordered)).withColumn("_lsum", F.sum(value).over(ordered.rowsBetween(1 - n, 0)))
    if n == 1:
        return local.withColumn(total, F.col("_lsum")).withColumn(rows, F.lit(1)).drop("_chunk", "_lpos", "_lsum")
    last = local.withColumn("_crows", F.count(F.lit(1)).over(own)).where(F.col("_crows") - F.col("_lpos") < n - 1)
    # Values sit in structs, as lists leave out bare NULLs.
    tails = last.groupBy(*GROUP_KEY, "_chunk").agg(F.array_sort(F.collect_list(F.struct("_lpos", F.col(value).alias("v")))).alias("_tail"))
    before = Window.partitionBy(*GROUP_KEY).orderBy("_chunk").rowsBetween(1 - n, -1)
    carried = F.flatten(F.collect_list("_tail").over(before))
    chunks = tails.select(*GROUP_KEY, "_chunk", carried.alias("_carried"))
    lacking = F.greatest(F.lit(0), F.least(F.lit(n) - F.col("_lpos"), F.size("_carried")))
    taken = F.slice("_carried", F.size("_carried") - lacking + 1, lacking)
    zero = F.lit(0).cast(dict(local.dtypes)["_lsum"])
    earlier = F.aggregate(taken, zero, lambda out, row: (out + F.coalesce(row["v"], F.lit(0))).cast(dict(local.dtypes)["_lsum"]))
    return (
        local.join(chunks, [*GROUP_KEY, "_chunk"])
        .withColumn(total, F.coalesce("_lsum", zero) + F.when(lacking > 0, earlier).otherwise(zero))
        .withColumn(rows, F.least(F.col("_lpos"), F.lit(n)) + lacking)
        .drop("_chunk", "_lpos", "_lsum", "_carried")
    )


def with_neighbours(
    df: DataFrame, group: str, ts: str, tiebreak: str, value: str, prev_alias: str, next_alias: str, chunk: str = "day"
) -> DataFrame:
    """Add the previous and next ``value`` within the group, ordered by
    ``ts`` then ``tiebreak``: ``lag`` and ``lead`` inside each (group, day)
    chunk, with a chunk's first and last rows taking the last value of the
    preceding chunk and the first value of the following one from the
    (group, day) table. One join, on the chunk windows' partitioning."""
    chunked = _with_group_key(df, group).withColumn("_chunk", _chunk(ts, chunk))
    order = [F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()]
    w = Window.partitionBy(*GROUP_KEY, "_chunk").orderBy(*order)
    local = (
        chunked.withColumn("_lpos", F.row_number().over(w))
        .withColumn("_lprev", F.lag(value).over(w))
        .withColumn("_lnext", F.lead(value).over(w))
    )
    rank = F.struct(F.col(ts).isNotNull().alias("k0"), F.col(ts).alias("k1"), F.col(tiebreak).isNotNull().alias("k2"), F.col(tiebreak).alias("k3"))
    chunks = chunked.groupBy(*GROUP_KEY, "_chunk").agg(
        F.count(F.lit(1)).alias("_crows"),
        F.min_by(F.col(value), rank).alias("_cfirst"),
        F.max_by(F.col(value), rank).alias("_clast"),
    )
    cw = Window.partitionBy(*GROUP_KEY).orderBy(F.col("_chunk").asc_nulls_first())
    edges = chunks.select(
        *GROUP_KEY,
        "_chunk",
        "_crows",
        F.lag("_clast").over(cw).alias("_before"),
        F.lead("_cfirst").over(cw).alias("_after"),
    )
    joined = local.join(edges, [*GROUP_KEY, "_chunk"], "inner")
    return joined.withColumn(
        prev_alias, F.when(F.col("_lpos") == 1, F.col("_before")).otherwise(F.col("_lprev"))
    ).withColumn(
        next_alias, F.when(F.col("_lpos") == F.col("_crows"), F.col("_after")).otherwise(F.col("_lnext"))
    ).drop("_chunk", "_lpos", "_lprev", "_lnext", "_crows", "_before", "_after")
