"""Global ranking and selection of extreme substitutions.

The total order K is ``(saprot_score, protein_ord, position, mut_aa)``: ties in score go
by protein input order, then position, then substituted letter (alphabetical). Ranking
and selection are global across all proteins, never per protein.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutscape.functions.alphabet import HIGH_GROUP, LOW_GROUP
from mutscape.functions.columns import mutant_id, mutant_sequence, mutation_label, score_sort_key
from mutscape.operators.ordering import global_row_number
from mutscape.session import materialize

SCORE_COLS = ["protein_id", "position", "wt_aa", "mut_aa", "mutation", "saprot_score"]

SELECTED_SCHEMA = T.StructType(
    [
        T.StructField("protein_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("wt_aa", T.StringType()),
        T.StructField("mut_aa", T.StringType()),
        T.StructField("mutation", T.StringType()),
        T.StructField("saprot_score", T.DoubleType()),
        T.StructField("selection_group", T.StringType()),
        T.StructField("selection_rank", T.IntegerType()),
        T.StructField("mutant_id", T.StringType()),
        T.StructField("gpsite_id", T.StringType()),
        T.StructField("mutant_sequence", T.StringType()),
    ]
)


def order_low() -> list[Column]:
    return [
        score_sort_key("saprot_score").asc(),
        F.col("protein_ord").asc(),
        F.col("position").asc(),
        F.col("mut_aa").asc(),
    ]


def order_high() -> list[Column]:
    return [
        score_sort_key("saprot_score").desc(),
        F.col("protein_ord").desc(),
        F.col("position").desc(),
        F.col("mut_aa").desc(),
    ]


def with_protein_ord(scores: DataFrame, proteins: DataFrame) -> DataFrame:
    return scores.join(proteins.select("protein_id", "protein_ord"), "protein_id")


def global_rank(scores: DataFrame, proteins: DataFrame) -> DataFrame:
    """Number every score 1..M in order K as ``saprot_rank`` (bigint), plus protein_ord.

    Uses range partitioning and per-bucket offsets, so no single task sees all rows. Labels follow
    from letters and positions, so they are made anew instead of being moved.
    """
    keyed = with_protein_ord(scores.select(*SCORE_COLS), proteins).drop("mutation")
    ranked = global_row_number(keyed, order_low(), "saprot_rank", name="ranked-scores")
    return ranked.select(*[labelled(c) for c in SCORE_COLS], "protein_ord", "saprot_rank")


def labelled(column: str) -> Column:
    """A column of a score table that may lack its labels."""
    return mutation_label("wt_aa", "position", "mut_aa").alias("mutation") if column == "mutation" else F.col(column)


def _tail(keyed: DataFrame, n: int, group: str, order: list[Column]) -> DataFrame:
    top = keyed.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("selection_group", F.lit(group)).withColumn(
        "selection_rank", F.row_number().over(w).cast("int")
    )


def select_extremes(scores: DataFrame, proteins: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest (``low_score``) and ``n`` highest (``high_score``) scores overall.

    Both tails are kept even when they overlap. Each selected variant gets its rank in its
    tail (1 = most extreme), ``mutant_id``/``gpsite_id`` and the mutant sequence.

    The n lowest scores belong to the n proteins whose own lowest scores are lowest, and likewise
    for the highest. So one row per protein tells which proteins matter, and only the scores of
    those, at most 2n, are put in order.
    """
    spark = scores.sparkSession
    if n <= 0:
        return spark.createDataFrame([], SELECTED_SCHEMA)
    ranges = materialize(with_protein_ord(_score_ranges(scores), proteins), "score-ranges")
    low = ranges.orderBy(F.col("lowest").asc(), F.col("protein_ord").asc()).limit(n)
    high = ranges.orderBy(F.col("highest").desc(), F.col("protein_ord").desc()).limit(n)
    # Unlike a join, a filter also spares making the scores of all other proteins.
    ids = [r.protein_id for r in low.union(high).select("protein_id").distinct().collect()]
    candidates = materialize(scores.select(*SCORE_COLS).where(F.col("protein_id").isin(ids)), "extreme-proteins")
    tails = _tail(with_protein_ord(candidates, low), n, LOW_GROUP, order_low()).unionByName(
        _tail(with_protein_ord(candidates, high), n, HIGH_GROUP, order_high())
    )
    return _with_mutants(tails, proteins)


def _score_ranges(scores: DataFrame) -> DataFrame:
    """Per protein its ``lowest`` and ``highest`` score; a missing score is lower than any other."""
    key = score_sort_key("saprot_score")
    lowest = F.when(F.count(key) == F.count(F.lit(1)), F.min(key))
    return scores.groupBy("protein_id").agg(lowest.alias("lowest"), F.max(key).alias("highest"))


def _with_mutants(tails: DataFrame, proteins: DataFrame) -> DataFrame:
    """Add ids and sequences of the mutants to at most 2n selected variants."""
    joined = proteins.select("protein_id", "sequence").join(F.broadcast(tails), "protein_id")
    mid = mutant_id("protein_id", "mutation", "selection_group")
    return joined.select(
        *SCORE_COLS,
        "selection_group",
        "selection_rank",
        mid.alias("mutant_id"),
        mid.alias("gpsite_id"),
        mutant_sequence("sequence", "position", "mut_aa").alias("mutant_sequence"),
    )


def select_from_ranked(ranked: DataFrame, ranks: int, proteins: DataFrame, n: int = 10) -> DataFrame:
    """Like :func:`select_extremes`, from a table with ``saprot_rank`` 1 to ``ranks``.

    The ranks tell who belongs to either tail, so nothing is sorted again.
    """
    from_top = F.lit(ranks + 1) - F.col("saprot_rank")
    tails = F.array(
        F.struct(F.lit(LOW_GROUP).alias("selection_group"), F.col("saprot_rank").cast("int").alias("selection_rank")),
        F.struct(F.lit(HIGH_GROUP).alias("selection_group"), from_top.cast("int").alias("selection_rank")),
    )
    extreme = ranked.where((F.col("saprot_rank") <= n) | (from_top <= n))
    chosen = extreme.select(*SCORE_COLS, F.inline(F.filter(tails, lambda t: t["selection_rank"] <= n)))
    return _with_mutants(chosen, proteins)


def selection_order() -> list[Column]:
    """Write order of a selection: low group first, each by rank."""
    return [
        F.when(F.col("selection_group") == LOW_GROUP, 0).otherwise(1),
        F.col("selection_rank"),
    ]


def per_protein_extremes(scores: DataFrame, n: int = 3) -> DataFrame:
    """For each protein its ``n`` lowest and ``n`` highest scores.

    ``row_number() <= n`` lets Spark keep only the top n per protein in every map task
    (a partial window group limit) before the shuffle, so a protein with very many
    variants never moves all of them.
    """
    base = scores.select("protein_id", "position", "mut_aa", "mutation", "saprot_score")
    key = score_sort_key("saprot_score")
    low_w = Window.partitionBy("protein_id").orderBy(key.asc(), F.col("position").asc(), F.col("mut_aa").asc())
    high_w = Window.partitionBy("protein_id").orderBy(
        key.desc(), F.col("position").desc(), F.col("mut_aa").desc()
    )
    low = base.withColumn("rank", F.row_number().over(low_w)).filter(F.col("rank") <= n)
    high = base.withColumn("rank", F.row_number().over(high_w)).filter(F.col("rank") <= n)
    cols = ["protein_id", "selection_group", "rank", "position", "mutation", "saprot_score"]
    return (
        low.withColumn("selection_group", F.lit(LOW_GROUP))
        .unionByName(high.withColumn("selection_group", F.lit(HIGH_GROUP)))
        .select(*cols)
        .withColumn("rank", F.col("rank").cast("int"))
    )
