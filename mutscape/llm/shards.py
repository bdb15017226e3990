"""Spread groups of rows that must stay together over shards of near equal size.

The largest group goes first, each to the shard with the least load so far (longest processing
time first, with a heap of loads). What the heap handles is bounded at every table size: a group
is an item of its own only if it holds more than one part in ``ITEMS`` of the total, so there are
fewer than ``ITEMS`` of those. All others are pooled by hash into ``ITEMS`` pools, and a pool is
one item. A shard can thus exceed the mean by about one pool, or by one group that is larger than
a whole shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.operators.ordering import ordinal_within
from mutscape.session import materialize

#: Largest number of groups handled on their own, and number of pools for all others.
ITEMS = 1 << 15

#: Each shard's rows are numbered in this many blocks (a power of two), apart from one another.
BLOCK_BITS = 12


def place_by_size(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: largest item first, each to the least loaded shard.

    Among equal loads the smaller shard number wins, among equal sizes the earlier item.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = heap[0]
        placed[item] = shard
        heapq.heapreplace(heap, (load + sizes[item], shard))
    return placed


def shard_groups(rows: DataFrame, size: str, group: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to all rows.

    Rows with the same value in ``group`` share a shard; rows with none are one group. A null
    ``size`` counts as 0. Slots follow a hash of the row, so that every shard comes in a mixed
    order that is the same on each run; equal rows take neighbouring slots. An empty table gives
    an empty result.
    """
    spark = rows.sparkSession
    weight, pool = F.coalesce(F.col(f"`{size}`"), F.lit(0)), F.pmod(F.xxhash64(f"`{group}`"), F.lit(ITEMS)).cast("int")
    total = rows.agg(F.sum(weight)).first()[0] or 0
    groups = rows.groupBy(F.col(f"`{group}`").alias("_group"), pool.alias("_pool")).agg(F.sum(weight).alias("_size"))
    alone = F.when(F.col("_size") * F.lit(ITEMS) > total, F.col("_group"))
    items = groups.groupBy(alone.alias("_alone"), "_pool").agg(F.sum("_size").alias("_size"))
    listed = sorted(items.collect(), key=lambda i: (i._pool, i._alone is not None, i._alone))
    placed = place_by_size([i._size for i in listed], shards)
    where = list(zip(listed, placed))

    # Both tables hold at most ITEMS rows, whatever the size of the input.
    key = f"_alone {dict(items.dtypes)['_alone']}"
    large = spark.createDataFrame([(i._alone, s) for i, s in where if i._alone is not None], f"{key}, _own int")
    pools = spark.createDataFrame([(i._pool, s) for i, s in where if i._alone is None], "_pool int, _pooled int")
    found = (
        rows.withColumn("_pool", pool)
        .join(F.broadcast(large), F.col(f"`{group}`") == F.col("_alone"), "left")
        .join(F.broadcast(pools), "_pool", "left")
        .withColumn("shard", F.coalesce("_own", "_pooled"))
        .drop("_alone", "_own", "_pool", "_pooled")
    )
    mixed = found.withColumn("_mix", F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]))
    block = F.shiftright("_mix", 64 - BLOCK_BITS)
    numbered = ordinal_within(mixed, ["shard"], ["_mix", *[F.col(f"`{c}`") for c in rows.columns]], block, "slot", "long")
    return numbered.withColumn("slot", F.col("slot") - 1).drop("_mix")


def shard_texts(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put documents into shards with near equal numbers of bytes; equal texts stay together.

    Returns doc_id, size (UTF-8 bytes of the text plus one, so that empty texts count too),
    text_crc32, shard and slot. A null text counts as an empty one. Other columns of ``docs``
    are not read.
    """
    text = F.coalesce("text", F.lit(""))
    small = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("text_key"),
    )
    return shard_groups(materialize(small, "text-sizes"), "size", "text_key", shards).drop("text_key")
