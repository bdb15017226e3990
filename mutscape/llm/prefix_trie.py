"""The tree of shared beginnings of conversations.

A conversation is a path of turns. Sorted by path, all conversations that begin alike are
neighbours, so a shard of the sorted table holds nearly all of its nodes whole and finishes them in
one pass. Only beginnings of the paths at which the shards are parted can reach over several
shards. Those paths form a small tree, the skeleton, which every task gets; tasks return partial
counts for its nodes, and these are added up at the end.

A turn is known by 144 bits of a SHA-256 hash, written as 24 characters, and a path is its turns'
keys in a row. One conversation's path and one open node per turn of it are held in memory.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.session import materialize, shuffle_partitions

#: Characters of one turn's key.
KEY = 24

#: Paths compared, for each shard, to choose where shards part, and the turns of them that count.
SAMPLES, SAMPLE_TURNS = 16, 256

#: Rows that a task returns at a time, and conversation ids in one row of ids.
ROWS, IDS = 8192, 8192

NODE = (
    "skeleton int, parent_skeleton int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_bytes bigint, ends_sha256 string, end_ids string, turn_bytes bigint"
)
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
NODE_ARROW = pa.schema(
    [(name, {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[kind]) for name, kind in (f.split() for f in NODE.split(", "))]
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path and the text bytes of each of its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    key = F.base64(F.substring(digest, 1, KEY * 3 // 4))
    steps = turns.select("conv_id", F.struct("turn", key.alias("key"), F.octet_length(text).alias("bytes")).alias("step"))
    if conversations is not None:
        steps = steps.union(conversations.select("conv_id", F.lit(None)))
    listed = steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return listed.select("conv_id", F.array_join("steps.key", "").alias("path"), F.col("steps.bytes").alias("sizes"))


def choose_splitters(paths: DataFrame, shards: int) -> list[tuple[str, int]]:
    """Up to ``shards`` - 1 places (path, conv_id) that part the sorted paths about evenly.

    They come from ``SAMPLES`` conversations for each shard, chosen by a hash of their id, with
    paths cut to ``SAMPLE_TURNS`` turns. So their size is bounded whatever the table holds, and
    another choice would only shift the load.
    """
    chosen = paths.select(F.substring("path", 1, KEY * SAMPLE_TURNS).alias("path"), "conv_id")
    rows = sorted(tuple(r) for r in chosen.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLES * shards).collect())
    return sorted({rows[len(rows) * i // shards] for i in range(1, shards)}) if rows else []


def build_skeleton(splitters: list[tuple[str, int]]) -> dict[tuple[int, str], int]:
    """The tree of the splitters' paths: (node, key of a turn) to the next node; the root is 0."""
    nodes: dict[tuple[int, str], int] = {}
    for path, _ in splitters:
        node = 0
        for at in range(0, len(path), KEY):
            node = nodes.setdefault((node, path[at : at + KEY]), len(nodes) + 1)
    return nodes


class _Node:
    """An open node: a beginning that the conversation in hand shares."""

    __slots__ = ("key", "size", "skeleton", "n", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key: str, size: int, skeleton: int | None):
        self.key, self.size, self.skeleton = key, size, skeleton
        self.n = self.children = self.leaves = self.saved = 0
        self.least = self.ends = None
        self.waiting: list[tuple] = []


class _Walk:
    """Visits conversations in order of their paths and gathers the rows of finished nodes."""

    def __init__(self, skeleton: dict[tuple[int, str], int]):
        self.skeleton = skeleton
        self.open = [_Node("", 0, 0)]
        self.rows: list[tuple] = []

    def visit(self, conv_id: int, path: str, sizes: list[int]) -> None:
        keys = [path[at : at + KEY] for at in range(0, len(path), KEY)]
        shared = 0
        while shared < len(keys) and shared + 1 < len(self.open) and self.open[shared + 1].key == keys[shared]:
            shared += 1
        self.close(shared)
        for key, size in zip(keys[shared:], sizes[shared:]):
            above = self.open[-1].skeleton
            self.open.append(_Node(key, size, None if above is None else self.skeleton.get((above, key))))
        node = self.open[-1]
        node.n += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.skeleton is None:
            if node.ends is None:
                node.ends = hashlib.sha256(str(conv_id).encode())
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) == IDS:
                self.hand_in_ids(node)

    def hand_in_ids(self, node: _Node) -> None:
        if node.ends:
            ids = ",".join(map(str, node.ends))
            self.rows.append((node.skeleton, None, node.ends[0], None, None, None, None, None, None, None, ids, None))
            node.ends = None

    def close(self, depth: int) -> None:
        """Finish all open nodes deeper than ``depth``."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            above, level = self.open[-1], len(self.open)
            above.n += node.n
            above.least = node.least if above.least is None else min(above.least, node.least)
            if node.skeleton is not None:
                self.hand_in(node, level)
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
            ends = (node.ends or hashlib.sha256()).hexdigest()
            above.children += 1
            above.leaves += leaves
            above.saved += saved
            self.rows += [(None, None, *row[:2], node.least, *row[2:], None, None) for row in node.waiting]
            row = (node.least, level, node.n, node.children, leaves, saved, ends)
            if above.skeleton is None:
                above.waiting.append(row)  # until the smallest conversation of the node above is known
            else:
                self.rows.append((None, above.skeleton, *row[:2], None, *row[2:], None, None))

    def hand_in(self, node: _Node, level: int) -> None:
        """Return what this task knows of a skeleton node, without the skeleton nodes below it."""
        self.hand_in_ids(node)
        if node.n:
            self.rows.append((node.skeleton, None, node.least, level, None, node.n, node.children, node.leaves, node.saved, None, None, node.size))

    def finish(self) -> None:
        self.close(0)
        self.hand_in(self.open[0], 0)


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), ROWS):
        columns = zip(*rows[start : start + ROWS])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODE_ARROW)], schema=NODE_ARROW)


def walk_shards(paths: DataFrame, shards: int) -> tuple[DataFrame, dict[tuple[int, str], int]]:
    """Deal sorted paths over shards and walk through each; also gives the skeleton used."""
    splitters = choose_splitters(paths, shards)
    skeleton = build_skeleton(splitters)
    shared = paths.sparkSession.sparkContext.broadcast((splitters, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(shared.value[0], place) for place in places], pa.int32())
            yield batch.append_column("shard", shard)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visitor = _Walk(shared.value[1])
        for batch in batches:
            for place in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                visitor.visit(*place)
                if len(visitor.rows) >= ROWS:
                    yield from _batches(visitor.rows)
                    visitor.rows = []
        visitor.finish()
        yield from _batches(visitor.rows)

    dealt = paths.select("conv_id", "path", "sizes").mapInArrow(deal, "conv_id bigint, path string, sizes array<int>, shard int")
    in_order = dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    return in_order.mapInArrow(walk, NODE), skeleton


def _digest_ids(walked: DataFrame) -> DataFrame:
    """For each skeleton node, the SHA-256 of the ids that end there, read in order as a stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for skeleton, ids in zip(batch.column("skeleton").to_pylist(), batch.column("end_ids").to_pylist()):
                if skeleton == node:
                    sha.update(b",")
                else:
                    if sha:
                        done.append((node, sha.hexdigest()))
                    node, sha = skeleton, hashlib.sha256()
                sha.update(ids.encode())
        if sha:
            done.append((node, sha.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int32()), pa.array([d[1] for d in done], pa.string())], names=["skeleton", "sha"])

    ids = walked.where("end_ids IS NOT NULL").select("skeleton", F.col("conv_id").alias("first_id"), "end_ids")
    return ids.repartition("skeleton").sortWithinPartitions("skeleton", "first_id").select("skeleton", "end_ids").mapInArrow(digest, "skeleton int, sha string")


def _finish_skeleton(walked: DataFrame, skeleton: dict[tuple[int, str], int]) -> list[tuple]:
    """Add up the tasks' partial counts and carry them to the root: rows (skeleton, *NODE_COLUMNS).

    The skeleton has at most ``SAMPLE_TURNS`` nodes for each shard, so it fits the driver.
    """
    counts = [F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    partial = walked.where("skeleton IS NOT NULL AND end_ids IS NULL").groupBy("skeleton")
    found = {r[0]: list(r[1:]) for r in partial.agg(F.min("conv_id"), F.min("depth"), F.min("turn_bytes"), *counts).collect()}
    digests = dict(map(tuple, _digest_ids(walked).collect()))
    above = {node: parent for (parent, _), node in skeleton.items()}
    rows = []
    for node in sorted(found, reverse=True):  # a node's number is greater than that of the node above
        least, depth, size, n, children, leaves, saved = found[node]
        leaves, saved = leaves or 1, saved + (n - 1) * size
        parent = found.get(above.get(node))
        if parent:
            parent[4] += 1
            parent[5] += leaves
            parent[6] += saved
        ends = digests.get(node, hashlib.sha256().hexdigest())
        rows.append((node, least, depth, parent and parent[0], n, children, leaves, saved, ends))
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` holds conv_id, turn, role and text. Turns are ordered by ``turn``, null first, and
    turns of the same number by a hash of role and text; repeated rows are turns of their own. A null
    role or text is an empty one. Rows without a conv_id belong to no conversation. ``conversations``
    may name further conversations (column conv_id) that have no turns. Without any conversation
    there are no rows.

    A node is known by conv_id, its smallest member, and depth, its number of turns. Members are
    the conversations that begin with it. Further columns: parent_conv_id (null at the root), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree, itself included),
    saved_bytes (over its subtree, the bytes of each node's last text times all members but one:
    what storing shared turns once would save) and ends_sha256 (a hash of the ids, in order and
    parted by commas, of the members that have no further turn).
    """
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    nodes, skeleton = walk_shards(paths, shuffle_partitions(spark))
    walked = materialize(nodes, "conversation-nodes")
    top = _finish_skeleton(walked, skeleton)
    shared = spark.createDataFrame(top, "skeleton int, " + ", ".join(f for f in NODE.split(", ") if f.split()[0] in NODE_COLUMNS))
    parents = shared.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("_parent"))
    local = walked.where("skeleton IS NULL").join(F.broadcast(parents), "parent_skeleton", "left")
    whole = local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return whole.select(*NODE_COLUMNS).union(shared.select(*NODE_COLUMNS))
