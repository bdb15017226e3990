"""Residues that lie close together in the folded structure.

A residue's place is that of its alpha carbon. To find neighbours without comparing all residues
of a protein, space is cut into cubes as wide as the greatest distance that counts: neighbours
then lie in the same cube or in adjoining ones. Residues at exactly the same place are compared as
one, so a broken file with all atoms at the origin costs no more than others.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = ["x", "y", "z"]

#: Coordinates are compared as whole numbers of this part of an ångström: structure files have
#: eight characters for one, so at most seven decimals.
UNITS = 10_000_000

#: Greatest distance for which sums of squares fit 64 bits.
MAX_DISTANCE = 80.0


def _whole(c: Column | str) -> Column:
    return F.round((F.col(c) if isinstance(c, str) else c) * UNITS).cast("long")


def near_places(places: DataFrame, distance: float) -> DataFrame:
    """Pairs of different places of one protein that are at most ``distance`` apart.

    ``places`` holds one row per place (protein_id, x, y, z) in ångström, without nulls, and any
    further columns. Each pair comes twice, once from either side: all columns of one place and
    those of the other in the struct ``near``.
    """
    if not 0 < distance <= MAX_DISTANCE:
        raise ValueError(f"a distance must be above 0 and at most {MAX_DISTANCE} ångström, not {distance}")
    side = round(distance * UNITS)
    cube = F.struct(*[F.floor(_whole(c) / side).cast("long").alias(c) for c in PLACE])
    here = places.withColumn("cube", cube)
    there = places.select("protein_id", F.struct(*places.columns).alias("near"), cube.alias("cube"))
    steps = F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip(step, PLACE)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    there = there.withColumn("step", F.explode(steps))
    around = F.struct(*[(F.col(f"cube.{c}") + F.col(f"step.{c}")).alias(c) for c in PLACE])
    there = there.select("protein_id", "near", around.alias("cube"))
    apart = sum(((_whole(c) - _whole(f"near.{c}")) * (_whole(c) - _whole(f"near.{c}")) for c in PLACE), F.lit(0).cast("long"))
    return here.join(there, ["protein_id", "cube"]).where((apart > 0) & (apart <= side * side)).drop("cube")


def pockets(residues: DataFrame, distance: float = 8.0) -> DataFrame:
    """Group binding residues into pockets: all that reach each other over near residues.

    ``residues`` holds protein_id, ligand, position, score and the place x, y, z (no nulls), one
    row per protein, ligand and position. One row per pocket: protein_id, ligand, pocket (its
    least position), positions (ascending), residues (their number) and mean_score.

    Links are found for all proteins in one join of places. Only the links of one protein are
    then put together in a task; they are limited by the length of its chain.
    """
    spots = residues.groupBy("protein_id", *PLACE).agg(F.collect_set("ligand").alias("ligands"), F.min("position").alias("spot"))
    shared = F.explode(F.array_intersect("ligands", "near.ligands")).alias("ligand")
    links = near_places(spots, distance).where("spot < near.spot").select("protein_id", shared, "spot", F.col("near.spot").alias("other"))
    alone = spots.select("protein_id", F.explode("ligands").alias("ligand"), "spot", F.col("spot").alias("other"))
    joined = links.union(alone).groupBy("protein_id").applyInPandas(_join_spots, "protein_id string, ligand string, spot int, label int")
    members = residues.join(spots.select("protein_id", *PLACE, "spot"), ["protein_id", *PLACE]).join(joined, ["protein_id", "ligand", "spot"])
    grouped = members.groupBy("protein_id", "ligand", "label").agg(
        F.sort_array(F.collect_list("position")).alias("positions"), F.avg("score").alias("mean_score")
    )
    return grouped.select(
        "protein_id", "ligand", F.col("positions")[0].alias("pocket"), "positions", F.size("positions").alias("residues"), "mean_score"
    )


def _join_spots(links: pd.DataFrame) -> pd.DataFrame:
    """Label the linked spots of one protein, apart for each ligand, by following links."""
    roots: dict[tuple[str, int], tuple[str, int]] = {}

    def root(spot: tuple[str, int]) -> tuple[str, int]:
        while (above := roots.setdefault(spot, spot)) != spot:
            roots[spot] = roots[above]
            spot = above
        return spot

    for ligand, a, b in zip(links.ligand, links.spot, links.other):
        first, second = root((ligand, a)), root((ligand, b))
        roots[max(first, second)] = min(first, second)
    rows = [(links.protein_id.iloc[0], ligand, spot, root((ligand, spot))[1]) for ligand, spot in list(roots)]
    return pd.DataFrame(rows, columns=["protein_id", "ligand", "spot", "label"])


def region_means(residues: DataFrame, distance: float = 8.0) -> DataFrame:
    """Each residue's mean score together with all residues near it, and how many those are.

    ``residues`` holds protein_id, x, y, z and mean_score without nulls, and any further columns,
    which stay. Adds ``neighbours`` and ``region_score``. Residues at one place share a region, so
    scores are added up by place before places are joined.
    """
    spots = residues.groupBy("protein_id", *PLACE).agg(F.count("*").alias("n"), F.sum("mean_score").alias("total"))
    around = near_places(spots, distance).select("protein_id", *PLACE, "near.n", "near.total")
    regions = around.union(spots).groupBy("protein_id", *PLACE).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return residues.join(regions, ["protein_id", *PLACE]).select(
        *residues.columns, (F.col("n") - 1).cast("int").alias("neighbours"), (F.col("total") / F.col("n")).alias("region_score")
    )
