"""Jobs that look for functional sites: where a folded protein binds, and where it tolerates no change.

They join predicted binding and substitution scores with the residues of the structure files. A
residue counts only where structure and sequence have the same letter at its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.functions.alphabet import BINDING_COLUMNS, LIGAND_KEYS
from mutscape.functions.columns import score_sort_key
from mutscape.operators import score_stats as ss
from mutscape.operators import space
from mutscape.operators import structures as st
from mutscape.operators.binding import MUTATION_LABEL, binding_hotspots
from mutscape.plans.queries import chain_a_of, current_of, table
from mutscape.session import materialize, new_scratch_path
from mutscape.sources import sinks
from mutscape.sources.binding import residue_binding_ingest
from mutscape.sources.pdb import parse_atoms, protein_id_of_file, record_name


def located_residues(pdb_lines: DataFrame, chain: str = "A") -> DataFrame:
    """Residues of a chain whose alpha carbon has a place: protein_id, position, aa, x, y, z."""
    residues = st.chain_residues(parse_atoms(pdb_lines, keep=("line_no",)), chain, places=True)
    return residues.where("x IS NOT NULL").select("protein_id", "position", "aa", "x", "y", "z")


def binding_pockets(spark: SparkSession, tables_dir: str, threshold: float = 0.5, distance: float = 8.0) -> DataFrame:
    """Sets of residues that bind the same ligand and lie close together in the fold."""
    rows, _ = residue_binding_ingest(table(spark, tables_dir, "binding_residues"))
    hot = binding_hotspots(rows, threshold).withColumnRenamed("seq_id", "protein_id")
    placed = located_residues(table(spark, tables_dir, "pdb_lines"))
    return space.pockets(materialize(hot.join(placed, ["protein_id", "position", "aa"]), "binding-places"), distance)


def sensitive_regions(spark: SparkSession, tables_dir: str, distance: float = 8.0) -> DataFrame:
    """Mean substitution score around each residue; also written as CSV, most sensitive first."""
    tolerance = ss.position_tolerance(current_of(spark, tables_dir)).select("protein_id", "position", "wt_aa", "mean_score")
    placed = located_residues(table(spark, tables_dir, "pdb_lines")).withColumnRenamed("aa", "wt_aa")
    scored = materialize(tolerance.join(placed, ["protein_id", "position", "wt_aa"]), "scored-places")
    regions = space.region_means(scored, distance).select("protein_id", "position", "wt_aa", "mean_score", "neighbours", "region_score")
    return _write_list(regions, "region_score", "sensitive-regions")


def candidate_residues(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Binding residues worth an experiment; also written as CSV, most sensitive first."""
    rows, _ = residue_binding_ingest(table(spark, tables_dir, "binding_residues"))
    found = nominate_residues(current_of(spark, tables_dir), rows, chain_a_of(spark, tables_dir), threshold)
    return _write_list(found, "mean_score", "candidate-residues")


def nominate_residues(current: DataFrame, binding: DataFrame, residues: DataFrame, threshold: float) -> DataFrame:
    """Scored positions at which some ligand's predicted binding reaches ``threshold``.

    NULL and NaN never reach it. The structure only adds its confidence, so a protein without one
    keeps its rows.
    """
    key = score_sort_key("saprot_score")
    scored = current.groupBy("protein_id", "position").agg(
        F.min("wt_aa").alias("wt_aa"),
        F.count("*").cast("int").alias("n"),
        F.avg("saprot_score").alias("mean_score"),
        F.min(F.struct(key, "mut_aa")).getField("mut_aa").alias("lowest_mut"),
        F.min(F.struct(-key, "mut_aa")).getField("mut_aa").alias("highest_mut"),
    )
    scores = F.array(*[F.struct(F.lit(k).alias("ligand"), F.col(c).alias("score")) for k, c in zip(LIGAND_KEYS, BINDING_COLUMNS)])
    bound = binding.select(
        F.col("seq_id").alias("protein_id"), "position", F.col("aa").alias("wt_aa"),
        F.filter(scores, lambda s: ~F.isnan(s["score"]) & (s["score"] >= threshold)).alias("bound"),
    ).where(F.size("bound") > 0)
    return (
        scored.join(bound, ["protein_id", "position", "wt_aa"])
        .join(residues.select("protein_id", "position", "plddt"), ["protein_id", "position"], "left")
        .select(*scored.columns, F.col("bound.ligand").alias("ligands"), F.array_max("bound.score").alias("binding"), "plddt")
    )


def binding_site_changes(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Residues that gain or lose predicted binding in a mutant, and how far from its mutation."""
    rows, _ = residue_binding_ingest(table(spark, tables_dir, "binding_residues"))
    return site_changes(rows, located_residues(table(spark, tables_dir, "pdb_lines")), threshold)


def site_changes(binding: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Compare each mutant with its parent, position by position and ligand by ligand.

    Mutant ids read ``<parent>_<label>_...``; those without a proper label take no part. ``distance``
    is NULL where the residue or the mutated one has no place in the parent's structure.
    """
    label = F.regexp_extract("seq_id", r"^[^_]*_([^_]*)", 1)
    mutants = binding.where(F.col("seq_id").contains("_") & label.rlike(MUTATION_LABEL)).select(
        "seq_id",
        F.substring_index("seq_id", "_", 1).alias("parent_id"),
        F.regexp_extract(label, MUTATION_LABEL, 2).try_cast("int").alias("mutated"),
        "position",
        *[F.col(c).alias(f"mutant_{c}") for c in BINDING_COLUMNS],
    )
    parents = binding.withColumnRenamed("seq_id", "parent_id")
    pairs = F.array(*[
        F.struct(F.lit(k).alias("ligand"), F.col(c).alias("parent_score"), F.col(f"mutant_{c}").alias("mutant_score"))
        for k, c in zip(LIGAND_KEYS, BINDING_COLUMNS)
    ])
    both = mutants.join(parents, ["parent_id", "position"]).select("seq_id", "parent_id", "mutated", "position", "aa", F.inline(pairs))

    def known(score: str) -> Column:
        return F.col(score).isNotNull() & ~F.isnan(score)

    gained, held = F.col("mutant_score") >= threshold, F.col("parent_score") >= threshold
    changed = both.where(known("parent_score") & known("mutant_score") & (gained != held))
    places = parents.select(F.col("parent_id").alias("protein_id"), "position", "aa").join(placed, ["protein_id", "position", "aa"])
    here = places.select(F.col("protein_id").alias("parent_id"), "position", F.struct("x", "y", "z").alias("here"))
    there = here.select("parent_id", F.col("position").alias("mutated"), F.col("here").alias("there"))
    apart = F.sqrt(sum(((F.col(f"here.{c}") - F.col(f"there.{c}")) ** 2 for c in "xyz"), F.lit(0.0)))
    return changed.join(here, ["parent_id", "position"], "left").join(there, ["parent_id", "mutated"], "left").select(
        "seq_id", "parent_id", "position", "ligand", "aa", F.when(gained, "gained").otherwise("lost").alias("change"),
        "parent_score", "mutant_score", (F.col("mutant_score") - F.col("parent_score")).alias("delta"), apart.alias("distance"),
    )


def paint_structures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All structure lines with scores in the confidence field; also written as files to ``out_dir``."""
    lines = table(spark, tables_dir, "pdb_lines")
    painted = materialize(paint_lines(lines, ss.position_tolerance(current_of(spark, tables_dir))), "painted-lines")
    sinks.write_named_files(painted, out_dir or new_scratch_path(spark, "painted-structures"))
    return painted


def paint_lines(lines: DataFrame, tolerance: DataFrame, chain: str = "A") -> DataFrame:
    """Put each residue's mean score where a structure file has its confidence (columns 61 to 66).

    Only atoms of the chain change, in every model; viewers that colour by confidence then colour by
    score. The field is blank for residues without a score.
    """
    residues = st.chain_residues(parse_atoms(lines), chain).withColumnRenamed("aa", "wt_aa")
    scored = residues.join(tolerance, ["protein_id", "position", "wt_aa"]).select("protein_id", "res_seq", "ins_code", "mean_score")
    ours = (record_name() == "ATOM") & (F.substring("line", 22, 1) == chain)
    atoms = lines.where(ours).select(
        *lines.columns,
        protein_id_of_file().alias("protein_id"),
        F.trim(F.substring("line", 23, 4)).try_cast("int").alias("seq"),
        F.trim(F.substring("line", 27, 1)).alias("ins_code"),
    )
    found = atoms.join(scored, (F.col("seq").eqNullSafe(F.col("res_seq"))) & (atoms.protein_id == scored.protein_id) & (atoms.ins_code == scored.ins_code), "left")
    start, end = F.rpad(F.substring("line", 1, 60), 60, " "), F.substring("line", 67, 1 << 30)
    line = F.concat(start, _score_field(F.col("mean_score")), end).alias("line")
    columns = ["line_id", "file_name", "line_no"]
    return found.select(*columns, line).union(lines.where(~ours).select(*columns, "line"))


def _score_field(score: Column) -> Column:
    """A number in six characters, with two decimals or as many as fit; blank if it has none or can't fit."""
    texts = [F.round(score, d).try_cast(f"decimal(38,{d})").cast("string") for d in (2, 1, 0)]
    return F.coalesce(*[F.when(F.length(t) <= 6, F.lpad(t, 6, " ")) for t in texts], F.lit(" " * 6))


def _write_list(rows: DataFrame, first: str, name: str) -> DataFrame:
    """Write rows as CSV with the lowest ``first`` at the top, and return them as stored."""
    stored = materialize(rows, name)
    flat = [F.array_join(c, " ").alias(c) if t.startswith("array") else F.col(c) for c, t in stored.dtypes]
    sinks.write_ordered_csv(stored.select(*flat), stored.columns, [first, "protein_id", "position"], f"{new_scratch_path(rows.sparkSession, name)}.csv")
    return stored
