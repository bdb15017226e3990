"""Find nearest vectors through learnt partitions of their neighbour graph.

On a sample, a graph links each vector to its nearest neighbours. Halving this graph again and
again where few links are cut gives partitions of equal size. A small network learns from them
to which partitions a vector's neighbours belong. It files every vector under one partition
and sends a query to the most probable ones, whose vectors are all compared exactly.

Of equal vectors only as many are filed as one result can hold, those with the smallest ids, and
equal queries are searched once. So large groups of copies cost no more than small ones.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mutscape.llm.common import hash_share
from mutscape.session import materialize

#: Vectors that the partitions are learnt from, on average; all, if there are fewer.
SAMPLE = 4096
#: Sampled vectors per partition; more partitions than SAMPLE divided by it are never made.
PER_PARTITION = 128
#: Neighbours of each vector in the graph.
LINKS = 12
#: A query goes to its most probable partitions until they hold this probability.
CERTAINTY = 0.99
#: Filed vectors and queries that one task compares at a time.
BLOCK, QUERY_BLOCK = 16_384, 2048


class Router(NamedTuple):
    """A network with one hidden layer that gives each partition's probability."""

    scale: float
    hidden: np.ndarray
    output: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(vectors / self.scale, self.hidden, self.output)[1]


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def _forward(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.maximum(_with_one(x) @ hidden, 0)
    raw = _with_one(inner) @ output
    odds = np.exp(raw - raw.max(1, keepdims=True))
    return inner, odds / odds.sum(1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, links: int = LINKS) -> np.ndarray:
    """The numbers of each vector's nearest others, one row per vector."""
    squares, found = (vectors**2).sum(1), []
    for start in range(0, len(vectors), 128):
        part = vectors[start : start + 128]
        far = squares - 2 * part @ vectors.T
        far[np.arange(len(part)), np.arange(start, start + len(part))] = np.inf
        found.append(np.argpartition(far, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_partition(near: np.ndarray, halvings: int) -> np.ndarray:
    """Halve a graph ``halvings`` times into parts of equal size, cutting few links.

    Each part is split at the median of the slowest wave over its links, found by repeated
    averaging of neighbours.
    """
    size = len(near)
    a, b = np.repeat(np.arange(size), near.shape[1]), near.ravel()
    part, random = np.zeros(size, np.int64), np.random.default_rng(5)
    for _ in range(halvings):
        own = part[a] == part[b]
        left, right = np.r_[a[own], b[own]], np.r_[b[own], a[own]]
        degree, wave = np.bincount(left, minlength=size) + 1.0, random.standard_normal(size)
        total = np.bincount(part, degree)
        for _ in range(150):
            wave = (np.bincount(left, wave[right], size) + wave) / degree
            wave -= (np.bincount(part, wave * degree) / total)[part]
            wave /= np.sqrt(np.bincount(part, wave**2) + 1e-300)[part]
        order = np.lexsort((wave, part))
        sizes = np.bincount(part)
        place = np.empty(size, np.int64)
        place[order] = np.arange(size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (place >= sizes[part] / 2)
    return part


def learn_router(vectors: np.ndarray, passes: int = 40, width: int = 128) -> Router:
    """Partition a sample's neighbour graph and learn where a vector's neighbours are."""
    scale = float(np.sqrt((vectors**2).mean())) if len(vectors) else 1.0
    halvings = max(0, int(math.log2(max(1, len(vectors) / PER_PARTITION))))
    parts, dimensions, random = 1 << halvings, vectors.shape[1], np.random.default_rng(7)
    hidden = random.standard_normal((dimensions + 1, width)) / math.sqrt(dimensions)
    output = np.zeros((width + 1, parts))
    if parts == 1:
        return Router(scale, hidden, output)
    x, near = vectors / scale, neighbour_graph(vectors)
    goal = np.eye(parts)[balanced_partition(near, halvings)]
    goal = (goal + goal[near].mean(1)) / 2
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (hidden, output)]
    step = 0
    for _ in range(passes):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            step += 1
            inner, chance = _forward(x[rows], hidden, output)
            error = (chance - goal[rows]) / len(rows)
            slopes = _with_one(x[rows]).T @ ((error @ output[:-1].T) * (inner > 0)), _with_one(inner).T @ error
            for weights, slope, (mean, square) in zip((hidden, output), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weights -= 0.003 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Router(scale, hidden, output)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _smallest(df: DataFrame, key: str, k: int, *order: str) -> DataFrame:
    """The first ``k`` rows of each key in the given order."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", place).where(F.col("place") <= k)


def nearest_vectors(
    df: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    certainty: float = CERTAINTY,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, id and ``score``.

    ``is_query`` is a condition on ``id_col``; every row of ``df`` can be found, except by
    itself. ``score`` is the Euclidean distance; of equally near vectors the smaller id comes
    first. Null ids, and vectors that are null, zero or not finite, take no part. Vectors are near
    only to others of their length: the router is learnt for the commonest length, and each
    other length is one partition, searched in full. Rows that repeat an id and vector count once; of an id with several vectors
    the nearest counts.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size, total = (sizes[0]["size"], sizes[0]["count"]) if sizes else (1, 0)
    rows = rows.withColumn("same", F.xxhash64("vector"))
    common, other_part = F.size("vector") == size, (-F.size("vector")).alias("part")
    picked = rows.where(common & hash_share(F.col("same"), min(1.0, SAMPLE / max(1, total)), "router")).select("vector")
    sample = picked.distinct().toPandas()["vector"]
    router = learn_router(np.stack(sorted(sample, key=tuple)) if len(sample) else np.zeros((0, size)))
    shared = df.sparkSession.sparkContext.broadcast(router)

    def routed(frame: pd.DataFrame) -> np.ndarray:
        return shared.value.probabilities(np.stack(frame["vector"]))

    def file(frames):
        for frame in frames:
            if len(frame):
                yield frame.assign(part=routed(frame).argmax(1).astype(np.int32))

    def ask(frames):
        for frame in frames:
            if len(frame):
                chance = routed(frame)
                order = np.argsort(-chance, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(chance, order, 1), 1) - np.take_along_axis(chance, order, 1)
                row, place = np.nonzero(before < certainty)
                yield frame.iloc[row].assign(part=order[row, place].astype(np.int32))

    id_type = dict(rows.dtypes)["id"]
    single = rows.groupBy("same", "id").agg(F.first("vector").alias("vector"))
    kept = _smallest(single, "same", k + 1, "id").select("id", "vector")
    filed = kept.where(common).mapInPandas(file, f"id {id_type}, vector array<double>, part int")
    filed = materialize(filed.union(kept.where(~common).select("id", "vector", other_part)), "filed-vectors")
    asking = rows.where("asks").groupBy("same").agg(F.first("vector").alias("vector"))
    asked = asking.where(common).mapInPandas(ask, "same long, vector array<double>, part int")
    asked = materialize(asked.union(asking.where(~common).select("same", "vector", other_part)), "routed-queries")

    blocks = lambda table, name, most: table.groupBy("part").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    counts = F.broadcast(blocks(filed, "blocks", BLOCK).join(blocks(asked, "query_blocks", QUERY_BLOCK), "part"))
    numbers = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    left = asked.join(counts, "part").select(
        "part", F.pmod(F.col("same"), "query_blocks").cast("int").alias("query_block"), numbers("blocks").alias("block"), "same", "vector"
    )
    right = filed.join(counts, "part").select(
        "part", numbers("query_blocks").alias("query_block"), F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id", "vector"
    )

    def compare(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            ids, vectors = found["id"].to_numpy(), np.stack(found["vector"])
            squares = (vectors**2).sum(1)
            for start in range(0, len(queries), 128):
                part = queries.iloc[start : start + 128]
                wanted = np.stack(part["vector"])
                own = (wanted**2).sum(1)
                far = own[:, None] + squares - 2 * wanted @ vectors.T
                last = min(len(ids), k + 1) - 1
                slack = 1e-12 * (own + squares.max())
                limit = np.partition(far, last, axis=1)[:, last] + slack
                for i, same in enumerate(part["same"]):
                    near = np.flatnonzero(far[i] <= limit[i])
                    exact = np.sqrt(((vectors[near] - wanted[i]) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))
                    best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])][: k + 1]
                    out.append(pd.DataFrame({"same": same, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"same": [], "id": [], "score": []})

    key = ["part", "query_block", "block"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, f"same long, id {id_type}, score double")
    near = near.groupBy("same", "id").agg(F.min("score").alias("score"))
    lists = _smallest(near, "same", k + 1, "score", "id").groupBy("same").agg(
        F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near")
    )
    results = rows.where("asks").select("same", F.col("id").alias("query_id")).distinct().join(lists, "same")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    flat = results.select("query_id", F.posexplode(others).alias("place", "hit"))
    return flat.select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.id").alias(id_col), F.col("hit.score").alias("score")
    )
