"""What new deliveries changed in the selection, and what a protein still lacks for a whole run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.functions.columns import canonical_count
from mutscape.operators import structures as st
from mutscape.operators.ordering import ordinal_within
from mutscape.operators.ranking import select_extremes
from mutscape.plans.queries import chain_a_of, proteins_of, structure_catalog, table
from mutscape.session import materialize
from mutscape.sources.binding import overview_ingest, residue_binding_ingest
from mutscape.sources.scores import VARIANT_KEY, current_scores, valid_rows, winner_struct


def selection_changes(spark: SparkSession, tables_dir: str, n: int = 10, days: int = 30) -> DataFrame:
    """Which variants entered or left the selection in the last ``days`` before the latest receipt."""
    return compare_selections(table(spark, tables_dir, "score_rows"), proteins_of(spark, tables_dir), n, days)


def compare_selections(score_rows: DataFrame, proteins: DataFrame, n: int, days: int) -> DataFrame:
    """Select from the scores received up to a cut and from all of them, and compare.

    Both states of the score table come from one pass over the rows: an aggregation keeps each
    variant's winning row of all and its winning row up to the cut.
    """
    last = F.broadcast(score_rows.agg(F.max("received_at").alias("last")))
    rows = valid_rows(score_rows, proteins).join(last)
    early = F.col("received_at") <= F.col("last") - F.make_dt_interval(F.lit(days))
    winner = winner_struct("saprot_score", "wt_aa", "mutation")
    states = rows.groupBy(*VARIANT_KEY).agg(F.max(F.when(early, winner)).alias("before"), F.max(winner).alias("after"))
    stored = materialize(
        states.select(
            *VARIANT_KEY, "after.wt_aa", "after.mutation",
            F.col("before.saprot_score").alias("score_before"), F.col("after.saprot_score").alias("score_after"),
        ),
        "score-states",
    )

    def selected(when: str) -> DataFrame:
        scores = stored.where(f"score_{when} IS NOT NULL").withColumn("saprot_score", F.col(f"score_{when}"))
        chosen = select_extremes(scores, proteins, n)
        return chosen.select(*VARIANT_KEY, "selection_group", F.col("selection_rank").alias(f"rank_{when}"))

    both = selected("before").join(selected("after"), [*VARIANT_KEY, "selection_group"], "full")
    change = F.when(F.col("rank_before").isNull(), "entered").when(F.col("rank_after").isNull(), "left").otherwise("kept")
    # At most 4n rows look up their scores.
    return stored.join(F.broadcast(both), VARIANT_KEY).select(
        "protein_id", "mutation", "selection_group", change.alias("change"), "rank_before", "rank_after", "score_before", "score_after"
    )


def protein_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per protein, what is missing or out of date: structure, scores or binding prediction."""
    proteins = proteins_of(spark, tables_dir)
    catalog = structure_catalog(spark, tables_dir)
    rows, _ = residue_binding_ingest(table(spark, tables_dir, "binding_residues"))
    return readiness(
        proteins,
        st.missing_structures(proteins, catalog),
        st.length_mismatch(proteins, catalog, chain_a_of(spark, tables_dir)),
        current_scores(table(spark, tables_dir, "score_rows"), proteins),
        overview_ingest(table(spark, tables_dir, "binding_overview")),
        rows,
    )


def readiness(
    proteins: DataFrame, missing: DataFrame, mismatch: DataFrame, current: DataFrame, overview: DataFrame, residues: DataFrame
) -> DataFrame:
    """Join the findings of the single checks, one row per protein.

    A binding prediction is stale when it was made for another sequence: its reported length or its
    residues differ. Residues are compared by a digest, so no protein's residues are gathered.
    """
    structures = missing.select("protein_id", F.lit("missing").alias("structure")).unionByName(
        mismatch.select("protein_id", F.lit("length_mismatch").alias("structure"))
    )
    scored = current.groupBy("protein_id").agg(F.count("*").alias("scored"))
    reported = overview.select(F.col("seq_id").alias("protein_id"), F.struct("length").alias("reported"))
    predicted = sequence_digests(residues).withColumnRenamed("seq_id", "protein_id")
    joined = proteins.select("protein_id", "protein_ord", "sequence", F.length("sequence").alias("length"))
    for found in (structures, scored, reported, predicted):
        joined = joined.join(found, "protein_id", "left")
    other = (F.col("letters") != F.col("length")) | (F.col("digest") != digest_of("sequence"))
    binding = (
        F.when(F.col("reported").isNull(), "missing")
        .when(~F.col("reported.length").eqNullSafe(F.col("length")) | F.coalesce(other, F.lit(False)), "stale")
        .otherwise("ok")
    )
    gaps = canonical_count("sequence").cast("long") * 19 - F.coalesce("scored", F.lit(0))
    rows = joined.select(
        "protein_id", "protein_ord", F.coalesce("structure", F.lit("ok")).alias("structure"),
        gaps.alias("missing_scores"), binding.alias("binding"),
    )
    return rows.withColumn("ready", (F.col("structure") == "ok") & (F.col("binding") == "ok") & (F.col("missing_scores") == 0))


def digest_of(sequence: str) -> F.Column:
    """A digest of a sequence that adds up from its letters, each hashed with its position."""
    letters = F.transform(F.split(sequence, ""), lambda letter, i: F.xxhash64(i + 1, letter))
    return F.when(F.length(sequence) > 0, F.aggregate(letters, F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))).otherwise(0)


def sequence_digests(residues: DataFrame) -> DataFrame:
    """Per seq_id, the number of ``letters`` in residue rows and the ``digest`` of their sequence.

    Letters count in order of position, whatever the numbers: the digest is :func:`digest_of` of the
    joined string.
    """
    letters = residues.select("seq_id", "position", F.posexplode(F.split("aa", "")).alias("part", "letter")).where("letter <> ''")
    block = F.floor(F.col("position") / 4096)
    placed = ordinal_within(letters, ["seq_id"], ["position", "part"], block, "place")
    return placed.groupBy("seq_id").agg(F.count("*").alias("letters"), F.bit_xor(F.xxhash64("place", "letter")).alias("digest"))
