"""What each quality filter removes, in every order in which the filters can run.

Whether a document fails a filter doesn't depend on the other filters. So documents are first
counted by the set of filters they fail, one bit for each (a mask). A recursive query then
extends orders of filters by one unused filter at a time and looks only at those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most filters that one audit takes: 6 filters have 1957 beginnings of orders and 64 masks.
MAX_FILTERS = 6

#: The filters of :func:`count_failures`, one letter each, in the order of their bits.
TEXT_FILTERS = "ABCDE"

AUDIT_SQL = """
WITH RECURSIVE
filters AS (SELECT substring({names}, CAST(id AS INT) + 1, 1) AS name, shiftleft(1, CAST(id AS INT)) AS bit FROM range({count})),
masks AS (SELECT CAST(id AS INT) AS mask FROM range(shiftleft(1, {count}))),
-- One row for each beginning of an order and each mask; earlier holds the bits applied before.
steps(applied, step, earlier, bit, mask) AS (
    SELECT '', 0, 0, 0, mask FROM masks
    UNION ALL
    SELECT concat(applied, name), step + 1, earlier | steps.bit, filters.bit, mask
    FROM steps JOIN filters ON ((earlier | steps.bit) & filters.bit) = 0
),
metrics AS (
    SELECT part, applied, step,
        sum(IF(mask & (earlier | bit) = 0, n, 0)) AS kept,
        sum(IF(mask & earlier = 0 AND mask & bit <> 0, n, 0)) AS removed,
        sum(IF(mask & earlier <> 0 AND mask & bit <> 0, n, 0)) AS redundant,
        sum(IF(mask = bit, n, 0)) AS unique_fails,
        sum(IF(mask & earlier = 0 AND mask & bit <> 0, good, 0)) AS good_lost,
        sum(IF(mask & earlier = 0 AND mask & bit <> 0, toxic, 0)) AS toxic_lost
    FROM steps JOIN {cells} USING (mask)
    WHERE step > 0
    GROUP BY part, applied, step
),
orders AS (SELECT DISTINCT applied AS filter_order FROM steps WHERE step = {count}),
places AS (SELECT filter_order, explode(sequence(1, {count})) AS step FROM orders)
SELECT part, filter_order, metrics.step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, right(applied, 1)) AS shapley
FROM places JOIN metrics ON applied = left(filter_order, places.step)
"""


def audit_filters(cells: DataFrame, names: str) -> DataFrame:
    """One row per part, order of filters and step in it, with the counts of that step.

    ``cells`` holds columns part, mask, n, good and toxic: how many rows of a part fail exactly
    the filters whose bits are set, and how many of those are marked good and toxic. Filter
    ``names[i]``, one letter, has bit i. A step's counts are those kept after it, removed by it,
    failing it but removed earlier (redundant), failing no other filter (unique_fails) and the
    good and toxic ones removed by it; ``shapley`` sums what its filter removes over all orders.
    Parts come from ``cells``: without cells there are no rows.
    """
    if not 0 < len(names) <= MAX_FILTERS or len(set(names)) < len(names):
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} different filters, not {names!r}")
    return cells.sparkSession.sql(AUDIT_SQL, names=names, count=len(names), cells=cells)


def failed_by_text(text: Column) -> Column:
    """The bits of the filters that look at a text alone.

    A: fewer than 200 words; B: under half of the words are distinct; C: over 3 % of the
    characters are capital letters A to Z; D: holds any of the characters # $ % & * |.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")

    def judge(w: Column) -> Column:
        capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
        failed = [
            F.size(w) < 200,
            100 * F.size(F.array_distinct(w)) < 50 * F.size(w),
            100 * capitals.cast("long") > 3 * F.length(text).cast("long"),
            text.rlike("[#$%&*|]"),
        ]
        return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)), F.lit(0))

    # The words are split once, as the only element of an array that is then judged.
    return F.transform(F.array(words), judge)[0]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by language and by the :data:`TEXT_FILTERS` they fail, for an audit.

    A to D are those of :func:`failed_by_text`. E fails where a smaller doc_id has the same text;
    a document without an id neither fails it nor makes others fail. A null text is an empty one
    and a null language an empty string. ``labels`` marks documents by quality = 1 and toxic = 1;
    of several labels for one id, any mark counts.

    Copies are counted before they meet, so one text in very many documents is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_by_text(text).alias("mask"),
        F.sha2(text, 256).alias("text_key"),
        # Rows without an id find no label; this spreads them over the join's tasks.
        F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(0).alias("spread"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    marked = read.join(marks.withColumn("spread", F.lit(0).cast("long")), ["doc_id", "spread"], "left").fillna(0, ["good", "toxic"])
    kinds = ["text_key", "part", "mask", "good", "toxic"]
    by_id = marked.groupBy("doc_id", "spread", *kinds).agg(F.count("*").alias("n"))
    named = F.col("doc_id").isNotNull()
    alike = by_id.groupBy(*kinds).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(named, 0).otherwise(F.col("n"))).alias("unnamed"),
        F.min(F.when(named, F.struct("doc_id", "n"))).alias("first"),
    )
    return _split_copies(alike).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def _split_copies(alike: DataFrame) -> DataFrame:
    """Part the documents of each kind into first ones and later copies, which fail E."""
    smallest = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    repeat = 1 << TEXT_FILTERS.index("E")
    firsts = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    both = F.array(
        F.struct(F.col("mask").alias("mask"), firsts.alias("n")),
        F.struct(F.col("mask").bitwiseOR(repeat).alias("mask"), (F.col("n") - firsts).alias("n")),
    )
    parted = alike.withColumn("smallest", smallest).select("part", "good", "toxic", F.explode(both).alias("b"))
    return parted.select("part", "good", "toxic", "b.mask", "b.n").where("n > 0")
