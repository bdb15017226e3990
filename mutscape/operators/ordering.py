"""Order-dependent primitives that stay distributed when one group is very large.

Spark windows run each window partition in one task, so a window partitioned by a key
that holds a large share of the rows (one file, one protein) would serialise the work.
The helpers below split every group into bounded blocks of the ordering column: the
window runs per (group, block), and a small per-block table carries state (a count, or
the latest marker) from earlier blocks. A global row number is computed with range
partitioning and per-bucket offsets instead of an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mutscape.session import materialize, shuffle_partitions

DEFAULT_BLOCK = 1 << 16


def _block_of(order_col: str, block_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("long")


def fill_forward(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    marker_col: str,
    out_col: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Attach to every row the latest marker at or before it within its group.

    Rows whose ``marker_col`` is non-NULL are markers. ``out_col`` becomes a struct
    ``(o, v)`` with the order value ``o`` and marker value ``v`` of the latest marker row at
    or before the row (by ``order_col``, numeric) in the same group, or NULL when none.
    """
    group_cols = list(group_cols)
    blk = _block_of(order_col, block_size)
    mark = F.when(
        F.col(marker_col).isNotNull(),
        F.struct(F.col(order_col).alias("o"), F.col(marker_col).alias("v")),
    )
    with_blk = df.withColumn("_blk", blk)
    w_in = (
        Window.partitionBy(*group_cols, "_blk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = with_blk.withColumn("_local", F.max(mark).over(w_in))
    # The running maximum already holds each block's last marker; aggregating the window
    # output keeps its (group, block) partitioning, so this needs no further shuffle.
    last_in_block = local.groupBy(*group_cols, "_blk").agg(F.max("_local").alias("_last"))
    w_blocks = (
        Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = last_in_block.select(
        *group_cols, "_blk", F.max("_last").over(w_blocks).alias("_carry")
    )
    return (
        local.join(carry, [*group_cols, "_blk"], "left")
        .withColumn(out_col, F.coalesce("_local", "_carry"))
        .drop("_blk", "_local", "_carry")
    )


def ordinal_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    block: Column,
    out_col: str,
    dtype: str = "int",
) -> DataFrame:
    """1-based row number within each group by ``order_cols``, as ``dtype``.

    ``block`` must be a column that never decreases along ``order_cols`` within a group
    (for example ``floor(res_seq / 4096)``) and is never null; each window then covers one
    block only.
    With no ``group_cols`` the numbering runs over the whole table; only the per-block
    size table (one row per block) is then ordered in one window.
    """
    group_cols = list(group_cols)
    with_blk = df.withColumn("_blk", block)
    w = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols)
    numbered = with_blk.withColumn("_rn", F.row_number().over(w))
    # Block sizes from the numbered rows: same partitioning as the window, no new shuffle.
    sizes = numbered.groupBy(*group_cols, "_blk").agg(F.max("_rn").alias("_n"))
    w_blocks = (
        Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        *group_cols, "_blk", F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_off")
    )
    return (
        numbered.join(offsets, [*group_cols, "_blk"])
        .withColumn(out_col, (F.col("_off") + F.col("_rn")).cast(dtype))
        .drop("_blk", "_rn", "_off")
    )


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    out_col: str,
    name: str = "ranked",
    num_buckets: int | None = None,
) -> DataFrame:
    """Number all rows 1..M in ``order_cols`` order without a single-task window.

    Rows are range-partitioned on the order (Spark samples the boundaries), sorted within
    each bucket and tagged with their bucket and position in it; that tagged table is
    written once to the scratch folder so the tags are fixed. Bucket sizes (one row per
    bucket, bounded by the bucket count) give each bucket's offset, and the rank is
    offset + position within the bucket.
    The order must be total (unique keys) for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = num_buckets or shuffle_partitions(spark)
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    stored = materialize(tagged, name)
    # One small row per bucket (at most ``n``): sizes go to the driver and come back as a
    # literal offset map, instead of another shuffle and join.
    sizes = (
        stored.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_seq").alias("base"))
        .orderBy("_bucket")
        .collect()
    )
    offsets, running = [], 0
    for row in sizes:
        offsets.append((row["_bucket"], running - row["base"]))
        running += row["n"]
    if not offsets:
        return stored.withColumn(out_col, F.lit(None).cast("long")).drop("_bucket", "_seq")
    shift = F.create_map(*[F.lit(v) for pair in offsets for v in pair])
    return stored.withColumn(
        out_col, (F.element_at(shift, F.col("_bucket")) + F.col("_seq") + 1).cast("long")
    ).drop("_bucket", "_seq")
