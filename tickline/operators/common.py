"""Small building blocks shared by the operators.

The size-checked helpers count a side before choosing a strategy: a small
side is broadcast (or turned into an ``IN`` list that reaches the Parquet
scan); a large one falls back to a shuffled join, which adaptive execution can
still convert or split at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size of a side sent to every executor as a broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024
# Largest key list turned into a pushed-down IN filter.
IN_LIST_LIMIT = 10_000


def row_width(schema: T.DataType) -> int:
    """Estimated bytes of one row, with Spark's default sizes (20 for a string, 8 for a bigint)."""
    if isinstance(schema, T.StructType):
        return sum(row_width(f.dataType) for f in schema.fields)
    if isinstance(schema, (T.ArrayType, T.MapType)):
        return 100
    if isinstance(schema, (T.StringType, T.BinaryType)):
        return 20
    if isinstance(schema, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    if isinstance(schema, T.DecimalType):
        return 8 if schema.precision <= 18 else 16
    if isinstance(schema, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(schema, T.ShortType):
        return 2
    return 8


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint when the frame's estimated size is at most ``max_bytes``, else the frame as is.

    The size is the counted rows (stopping one past the limit) times the
    estimated row width.
    """
    limit = max(1, max_bytes // max(1, row_width(df.schema)))
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def keep_keys(df: DataFrame, col: str, keys: DataFrame, key_col: str, limit: int = IN_LIST_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``col`` is one of ``keys[key_col]``.

    A short key list becomes an ``IN`` predicate, which Parquet uses to skip
    row groups; a long one becomes a left-semi join.
    """
    distinct = keys.select(F.col(key_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    sample = distinct.limit(limit + 1).collect()
    if len(sample) <= limit:
        return df.where(F.col(col).isin([r["_k"] for r in sample]))
    return df.join(distinct, df[col] == distinct["_k"], "left_semi")


def drop_keys(df: DataFrame, col: str, keys: DataFrame, key_col: str, limit: int = IN_LIST_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not one of ``keys[key_col]`` (NULL ``col`` kept)."""
    distinct = keys.select(F.col(key_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    sample = distinct.limit(limit + 1).collect()
    if len(sample) <= limit:
        values = [r["_k"] for r in sample]
        if not values:
            return df
        return df.where(~F.coalesce(F.col(col).isin(values), F.lit(False)))
    return df.join(distinct, df[col] == distinct["_k"], "left_anti")


def first_by(value: str | Column, *order: str | Column) -> Column:
    """Value of the row with the smallest ordering tuple (rows with NULL value skipped)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min_by(value, F.when(value.isNotNull(), F.struct(*order)))


def last_by(value: str | Column, *order: str | Column) -> Column:
    """Value of the row with the largest ordering tuple (rows with NULL value skipped)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))


def sequence_numbers(df: DataFrame, order: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Consecutive numbers from 1 in ``order``, computed without a single-task sort.

    The frame is range-partitioned on ``order`` and sorted within each
    partition; each partition numbers its own rows in that order (the low bits
    of ``monotonically_increasing_id`` count rows within a partition), and a
    per-partition offset (one row per partition) shifts them. The range
    exchange is the only shuffle of the rows.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_off")
    )


def running_sums(df: DataFrame, group: str, order: str, values: list[str], block: int = 100_000) -> DataFrame:
    """Per distinct (``group``, ``order``): running sum and count of each of ``values``.

    For every value column ``v`` the result holds ``v_sum`` and ``v_count``
    (non-NULL values) over the rows of the group whose bigint ``order`` is at
    most the row's own, so rows sharing an order value share one result. The
    prefix is taken in blocks of ``block`` consecutive order values: a running
    window within each (group, block), plus a prefix over the block totals of
    the group, one row per non-empty block. No task holds more than one block
    of a group, however many rows the group has.
    """
    keyed = df.groupBy(group, order).agg(
        *[F.sum(v).alias(f"{v}_sum") for v in values], *[F.count(v).alias(f"{v}_count") for v in values]
    ).withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    outs = [f"{v}_{k}" for v in values for k in ("sum", "count")]
    within = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select(group, order, "_blk", *[F.sum(c).over(within).alias(c) for c in outs])
    totals = keyed.groupBy(group, "_blk").agg(*[F.sum(c).alias(c) for c in outs])
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_blk", *[F.sum(c).over(before).alias(f"_off_{c}") for c in outs])
    joined = local.join(broadcast_if_small(offsets), [group, "_blk"], "left")
    return joined.select(
        group,
        order,
        *[
            (
                F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_off_{c}"), F.lit(0))
                if c.endswith("_count")
                else F.when(
                    F.col(c).isNotNull() | F.col(f"_off_{c}").isNotNull(),
                    F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_off_{c}"), F.lit(0)),
                )
            ).alias(c)
            for c in outs
        ],
    )
