"""Join texts whose sets of word shingles are similar, without comparing all pairs.

Texts with equal sets are one node. If two sets are similar enough, then under any fixed
order of all shingles their first few shingles (the prefixes) have one in common. Pairs that
share a prefix shingle under one order are candidates, and only those that also do so under
further orders are compared in full. The orders put shingles that many texts share last.
Below the smaller of two prefixes' ends, a shingle in only one prefix is in only one set. More
such shingles than similar sets can have rule a pair out, under each order. So do more unequal
bits in the sets' signatures, whose bits tell whether a set has an odd number of shingles there.

A shingle in many prefixes would still give a number of pairs that grows with its square.
Each such list is therefore compared with one member first. Texts found similar that way are
merged into groups. Then what is outside a list's largest group is compared with one member of
that group, another one in each list, and merged again. A member that its whole list has been
compared with leaves the list, so short lists are soon done with. Only pairs between groups that are still
apart are compared one by one, from the smaller side. No link between groups is lost, because
groups are only merged along verified links.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mutscape.llm.common import text_blocks
from mutscape.llm.components import connected_components
from mutscape.llm.words import WordHasher, mix
from mutscape.session import materialize, release

#: Seeds of the orders; the first one finds candidates, the others filter them.
ORDERS = (11, 23, 37)
#: Shingles whose frequency the orders know; it only affects speed.
FREQUENT = 200_000
#: Shingles that a task counts at a time.
COUNTED = 1 << 22
#: Times that each list is compared with one of its members before pairs are listed; it only affects speed.
PIVOTS = 3
#: Columns of a set's signature, 64 bits each.
SIGNATURE = ("bits0", "bits1", "bits2", "bits3")


def similar_texts(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    Two texts are linked if the intersection of their sets of ``words``-word shingles has at
    least ``percent`` percent of the union's size. ``component_id`` is the smallest id that a
    row reaches over links, its own included. A null text or one without words has no
    shingles and no links. Rows with a null id come back too; if all of a component have
    none, ``component_id`` is null.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs, words))
    read = lambda rows, orders, whole: rows.mapInArrow(*_reader(rows, frequent, words, percent, orders, whole))
    rows = materialize(read(docs, ORDERS[:1], False), "prefixes")
    firsts = [F.first(name).alias(name) for name in ("n", *SIGNATURE, "p0")]
    nodes = rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), *firsts)
    nodes = materialize(nodes, "nodes")
    prefixes, rows = rows, materialize(rows.select("id", "n", "node"), "row-nodes")
    release(prefixes)
    links = _links(nodes, lambda pairs: _verified(docs, nodes, pairs, read, percent), percent)
    groups = connected_components(links)
    named = nodes.select("node", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = named.join(smallest, "component").select("node", "component_id")
    own = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    every = rows.where("n > 0").join(found, "node").select("id", "n", "component_id").union(own)
    return every.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The input without similar texts: exactly one row of each component.

    That is the row with the smallest id, and among rows of one id the one with the smallest
    hash; rows with a null id come last. Ids may repeat, also with different texts. Of rows
    without words, only those that are equal in all columns count as copies.
    """
    # Ids may be null or repeated, so rows are told apart by a number that is stored with them.
    rows = materialize(df.withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    found = similar_texts(rows, "row_number", text_col, words, percent)
    digest = F.xxhash64(*[F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind])
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest.alias("digest"), "row_number")
    ranked = rows.select("row_number", order.alias("order")).join(found, "row_number")
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")).alias("component"), F.when(wordless, F.col("order.digest")).alias("copy")]
    # Stored first, so that Spark knows their size and moves no texts for a table that fits every task.
    kept = materialize(ranked.groupBy(*group).agg(F.min("order").alias("order")).select("order.row_number"), "kept")
    return rows.join(kept, "row_number", "left_semi").drop("row_number")


def _frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The shingles that most texts share, as rows of shingle and logarithm of its count."""

    def count(batches):
        hasher, held, size = WordHasher(), [], 0

        def counted():
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"shingle": shingles[n > 1].view(np.int64), "n": n[n > 1].astype(np.int64)})

        for batch in batches:
            for part in text_blocks(batch, "text"):
                held += hasher.shingles(part.column("text").to_pylist(), words)
                size += sum(map(len, held[-len(part) :]))
                if size > COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    sums = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = sums.where("n >= 20").orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    found = top.select("shingle", F.floor(F.log2("n")).cast("long").alias("level")).toPandas()
    return found.sort_values("shingle").to_numpy(np.int64).reshape(-1, 2)


def _prefix(order: np.ndarray, start: int, size: int, kept: int) -> np.ndarray:
    """The first ``kept`` shingles of a set, as their numbers in an order."""
    own = order[start : start + size]
    return np.sort(np.partition(own, kept - 1)[:kept] if kept < size else own)


def _signatures(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, which of its bits an odd number of its shingles falls on."""
    width = 64 * len(SIGNATURE)
    at = np.repeat(np.arange(len(sizes)) * width, sizes) + (flat >> np.uint64(32)).astype(np.int64) % width
    odd = np.bincount(at, minlength=len(sizes) * width).reshape(-1, width) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def _may_differ(shingles: Column, sizes: Column, percent: int) -> Column:
    """Whether two similar sets of ``sizes`` members together can have so many that they don't share."""
    return shingles * (100 + percent) <= sizes * (100 - percent)


def _reader(docs: DataFrame, frequent: Broadcast, words: int, percent: int, orders: tuple[int, ...], whole: bool):
    """A function over batches, and its columns: each row's id, set size, node (a hash of the
    set) and signature, its prefix under each order and, if wanted, the whole set."""
    prefixes = [f"p{i}" for i in range(len(orders))]

    def run(batches):
        hasher, table = WordHasher(), frequent.value
        for part in (part for batch in batches for part in text_blocks(batch, "text")):
            sets = hasher.shingles(part.column("text").to_pylist(), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            starts = np.r_[0, np.cumsum(sizes)]
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
            level = np.zeros(len(flat), np.uint64)
            if len(table):
                at = np.minimum(np.searchsorted(table[:, 0], flat.view(np.int64)), len(table) - 1)
                level = np.where(table[at, 0] == flat.view(np.int64), table[at, 1], 0).astype(np.uint64)
            keep = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
            nodes = [mix(s.sum(dtype=np.uint64, keepdims=True) + np.bitwise_xor.reduce(mix(s)))[0] if len(s) else 0 for s in sets]
            columns = [part.column("id"), pa.array(sizes), pa.array(np.array(nodes, np.uint64).view(np.int64))]
            columns += [pa.array(bits) for bits in np.ascontiguousarray(_signatures(flat, sizes).T)]
            for seed in orders:
                order = (mix(flat ^ np.uint64(seed)) >> np.uint64(8)) | (level << np.uint64(56))
                chosen = [_prefix(order, *x) for x in zip(starts.tolist(), sizes.tolist(), keep.tolist())]
                values = np.concatenate([*chosen, np.zeros(0, np.uint64)]).view(np.int64)
                columns.append(pa.ListArray.from_arrays(np.r_[0, np.cumsum(keep)].astype(np.int32), pa.array(values)))
            if whole:
                columns.append(pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(flat.view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "node", *SIGNATURE, *prefixes, *["shingles"] * whole])

    lists = "".join(f", {name} array<long>" for name in [*prefixes, *["shingles"] * whole])
    bits = "".join(f", {name} long" for name in SIGNATURE)
    return run, f"id {dict(docs.dtypes)['id']}, n long, node long{bits}{lists}"


def _links(nodes: DataFrame, verified: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) that connect the nodes exactly as all similar pairs do."""
    member = ["node", "n", "place", *SIGNATURE]
    postings = nodes.select("node", F.posexplode("p0").alias("place", "token"))
    # A window counts them in place, so each posting is moved once.
    shared = postings.withColumn("k", F.count("*").over(Window.partitionBy("token"))).where("k > 1")
    shared = materialize(shared.drop("k").join(nodes.select("node", "n", *SIGNATURE), "node"), "postings")
    # Two similar sets are in the same or in neighbouring size classes, so in a common cell.
    size_class = F.floor(F.log("n") / math.log(100 / (percent - 0.01))).cast("int")
    key = ["token", "cell"]
    cells = shared.select(
        "token", F.explode(F.array(size_class, size_class + 1)).alias("cell"), *member
    )

    def with_pivots(cells: DataFrame) -> DataFrame:
        """Cells of several groups, each row with one member of its cell's largest group."""
        pivot = F.struct("group", F.xxhash64("node", "token").alias("draw"), *member)
        ends = cells.groupBy(*key).agg(F.min("group").alias("smallest"), F.max(pivot).alias("other"))
        mixed = ends.where(F.col("smallest") != F.col("other.group")).select(*key, "other")
        return materialize(cells.join(mixed, key), "cells")

    def candidates(pairs: DataFrame) -> DataFrame:
        sizes = F.least("n", "other.n") * 100 >= F.greatest("n", "other.n") * percent
        # Where two sets share their first shingle, all earlier ones are in only one of them.
        before = F.col("place") + F.col("other.place")
        unequal = sum(F.bit_count(F.col(bits).bitwiseXOR(F.col(f"other.{bits}"))) for bits in SIGNATURE)
        both = F.col("n") + F.col("other.n")
        close = _may_differ(before, both, percent) & _may_differ(unequal, both, percent)
        pairs = pairs.where((F.col("group") != F.col("other.group")) & sizes & close)
        return pairs.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()

    alone = F.struct(F.lit(1).cast("long").alias("members"), F.col("node").alias("component"))
    cells = with_pivots(cells.withColumn("group", alone))
    release(shared)
    links = None
    for _ in range(PIVOTS):
        near = verified(candidates(cells))
        links = near if links is None else links.union(near)
        groups = connected_components(links)
        sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
        merged = groups.join(sizes, "component").select("node", F.struct("members", "component").alias("merged"))
        # The pivot has been compared with all other groups of its list, so it leaves the list.
        compared = cells
        regrouped = cells.where(F.col("node") != F.col("other.node")).drop("other").join(materialize(merged, "groups"), "node", "left")
        cells = with_pivots(regrouped.withColumn("group", F.coalesce("merged", "group")).drop("merged"))
        release(compared)
    others = cells.select(*key, F.struct(*member, "group").alias("other"))
    rest = cells.where(F.col("group") != F.col("other.group")).drop("other").join(others, key)
    links = links.union(verified(candidates(rest)))
    release(cells)
    return links


def _attach(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with columns of both sets, named ``a_`` and ``b_`` and the column."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _agreeing(pairs: DataFrame, sets: DataFrame, prefixes: list[str], percent: int) -> DataFrame:
    """Those pairs that may be similar by their prefixes under each of some orders."""

    def agree(prefix: str) -> Column:
        a, b = F.col(f"a_{prefix}"), F.col(f"b_{prefix}")
        end = F.least(F.element_at(a, -1), F.element_at(b, -1))
        alone = lambda one, other: F.size(F.array_except(F.filter(one, lambda x: x <= end), other))
        return F.arrays_overlap(a, b) & _may_differ(alone(a, b) + alone(b, a), F.col("a_n") + F.col("b_n"), percent)

    return _attach(pairs, sets, "n", *prefixes).where(reduce(and_, map(agree, prefixes))).select("a", "b")


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, read: Callable, percent: int) -> DataFrame:
    """Those candidate pairs that are similar, stored: first by every order, then by whole sets."""
    pairs = materialize(_agreeing(pairs, nodes, ["p0"], percent), "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes.select("node", "id"), "node")
    # Stored first, so that Spark knows their size: as long as they are few, the texts stay where they are.
    wanted = materialize(wanted.select("id"), "wanted")
    texts = docs.join(wanted, "id")
    sets = materialize(read(texts, ORDERS[1:], True), "sets")
    agreeing = _agreeing(pairs, sets, [f"p{i}" for i in range(len(ORDERS) - 1)], percent)

    # Sets are compared row by row inside the engine, so only one pair's sets are in memory at a time.
    both = _attach(agreeing, sets, "n", "shingles")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    alike = both.where(common * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent)
    near = materialize(alike.select("a", "b").distinct(), "near")
    for table in (pairs, wanted, sets):
        release(table)
    return near
