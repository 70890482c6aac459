"""Keys: first row per key, insert-if-absent and surrogate key assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, for each key, the row smallest by ``order`` then by the
    remaining columns, ascending with NULLs first.

    Done as ``min(struct(...))`` per key rather than a ranking window, so
    the reduction is partial on the map side: a key repeated on a third of
    all rows is collapsed inside each task before the shuffle instead of
    landing whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_first")
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in order + rest]
    ).select(*df.columns)


def insert_if_absent(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``existing``.

    A NULL key part never matches, so such rows always count as new, as
    ``ON CONFLICT DO NOTHING`` treats them.
    """
    return batch.join(existing.select(*keys), on=keys, how="left_anti")


def insert_if_absent_large(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``insert_if_absent`` for a small batch against a large table.

    A left anti join can only build its hash table from the existing side,
    so against a large table it shuffles every stored key. Here the stored
    keys are first semi-joined to the batch's keys (the small side, which
    adaptive execution can broadcast), and the batch is then anti-joined to
    the few matches."""
    held = existing.select(*keys).join(batch.select(*keys).distinct(), on=keys, how="left_semi")
    return batch.join(held, on=keys, how="left_anti")


def look_up(df: DataFrame, on: str, lookup: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """``df`` with the ``value`` that ``lookup`` holds for each row's ``on`` in
    its column ``key``, named ``alias``; NULL where it holds none.

    A looked-up key that stands on several rows, even with equal values, stops
    the job with that key in the error. Keys that no row asks for may repeat.
    The lookup is reduced to one row per key first, so no row of ``df`` is
    repeated, and the check filters joined rows, so it is made whatever
    columns are read in the end."""
    held = lookup.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_looked_up")).agg(F.min(value).alias(alias), F.count(F.lit(1)).alias("_holders"))
    several = F.raise_error(F.concat(F.lit(f"{alias}: several rows hold "), F.col("_looked_up").cast("string"))).cast("boolean")
    joined = df.join(held, df[on] == held["_looked_up"], "left")
    return joined.where(F.when(F.col("_holders") > 1, several).otherwise(F.lit(True))).drop("_looked_up", "_holders")


def max_key(existing: DataFrame, key_column: str) -> int:
    """Largest key already assigned (0 for an empty table); one scalar."""
    if existing.isEmpty():
        return 0
    row = existing.agg(F.max(key_column).alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0


ROWS_PER_KEY_BUCKET = 2_000_000


def assign_surrogate_keys(
    new_rows: DataFrame,
    natural_keys: list[str],
    key_column: str,
    start_after: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Give each row (distinct on ``natural_keys``) a unique bigint key above
    ``start_after``.

    Keys depend only on the set of natural keys: rows are hashed into
    ``buckets`` value buckets, numbered by natural key inside each bucket,
    and bucket sizes are summed into offsets on a table of ``buckets`` rows.
    No step gathers all rows into one task, unlike a global ``row_number``.
    Without ``buckets``, one bucket is used per two million new rows.
    """
    if buckets is None:
        buckets = max(16, -(-new_rows.count() // ROWS_PER_KEY_BUCKET))
    nk = [F.col(c) for c in natural_keys]
    hashed = new_rows.withColumn("_bucket", F.pmod(F.xxhash64(*nk), F.lit(buckets)).cast("int"))
    numbered = hashed.withColumn(
        "_pos",
        F.row_number().over(Window.partitionBy("_bucket").orderBy(*[c.asc_nulls_first() for c in nk])),
    )
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    keyed = numbered.join(F.broadcast(offsets), "_bucket")
    return keyed.withColumn(
        key_column, (F.lit(start_after) + F.col("_offset") + F.col("_pos")).cast("bigint")
    ).drop("_bucket", "_pos", "_offset")


def load_new_keys(spark: SparkSession, existing: DataFrame, candidates: DataFrame, natural_keys, key_column) -> DataFrame:
    """Candidates not yet present, keyed above the existing maximum."""
    fresh = insert_if_absent(existing, candidates, natural_keys)
    return assign_surrogate_keys(fresh, natural_keys, key_column, max_key(existing, key_column))


def staged_new_keys(
    spark: SparkSession,
    existing: DataFrame,
    candidates: DataFrame,
    natural_keys,
    key_column,
    staging: str,
    keys_from: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Like ``load_new_keys``, but the new rows are first written to
    ``staging`` and read back, so counting them and numbering them do not
    recompute the absent check. ``existing`` is what the candidates are
    checked against (it may be pruned to where matches can be); new keys
    start above the maximum of ``keys_from`` (default ``existing``).
    Returns (keyed rows, number of new rows)."""
    fresh = insert_if_absent_large(existing, candidates, natural_keys)
    fresh.write.parquet(staging)
    staged = spark.read.parquet(staging)
    n = staged.count()
    if n == 0:
        return staged.withColumn(key_column, F.lit(None).cast("bigint")), 0
    buckets = max(16, -(-n // ROWS_PER_KEY_BUCKET))
    start = max_key(keys_from if keys_from is not None else existing, key_column)
    return assign_surrogate_keys(staged, natural_keys, key_column, start, buckets), n
