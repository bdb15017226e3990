"""Residues and single-substitution variants of a protein table.

A protein table has at least ``protein_id`` and ``sequence``. Positions are 1-based and
never renumbered: a protein ``AXC`` has canonical residues at positions 1 and 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.functions.alphabet import AMINO_ACIDS
from mutscape.functions.columns import canonical_count, is_canonical, mutation_label, non_canonical_letters
from mutscape.session import spread


def residue_explode(proteins: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per character of every sequence: protein_id, position (from 1), aa."""
    non_empty = spread(proteins.filter(F.length("sequence") > 0), "protein_id")
    exploded = non_empty.select(
        "protein_id", *keep, F.posexplode(F.split("sequence", "")).alias("_pos", "aa")
    )
    return exploded.select(
        "protein_id", *keep, (F.col("_pos") + 1).cast("int").alias("position"), "aa"
    )


def canonical_residues(residues: DataFrame) -> DataFrame:
    """Residues whose letter is one of the twenty standard amino acids."""
    return residues.filter(is_canonical("aa"))


def saturation_variants(canonical: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every single substitution of every canonical residue: 19 rows per residue.

    Output: protein_id, position, wt_aa, mut_aa, mutation (label such as ``G35I``), plus
    any ``keep`` columns. The 20-letter literal is expanded in place, so no shuffle.
    """
    letters = F.array(*[F.lit(a) for a in AMINO_ACIDS])
    subs = canonical.select(
        "protein_id",
        *keep,
        "position",
        F.col("aa").alias("wt_aa"),
        F.explode(F.filter(letters, lambda x: x != F.col("aa"))).alias("mut_aa"),
    )
    return subs.withColumn("mutation", mutation_label("wt_aa", "position", "mut_aa"))


def variants_of_proteins(proteins: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Saturation variants straight from a protein table."""
    return saturation_variants(canonical_residues(residue_explode(proteins, keep)), keep)


def sequence_stats(proteins: DataFrame) -> DataFrame:
    """Per protein: length, standard and other letters, and the expected variant count."""
    length = F.length("sequence").cast("int")
    canonical = canonical_count("sequence").cast("int")
    return proteins.select(
        "protein_id",
        length.alias("length"),
        canonical.alias("canonical"),
        (length - canonical).cast("int").alias("other"),
        non_canonical_letters("sequence").alias("other_letters"),
        (canonical.cast("long") * 19).alias("expected_variants"),
    )
