"""Named jobs over a folder of input tables, one function per job taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per input: ``fasta_lines``, ``pdb_lines``,
``struct_tokens``, ``score_rows``, ``binding_residues`` and ``binding_overview``. Jobs that
write files put them in a fresh folder under the session's shared scratch root
(``spark.checkpoint.dir``); the lower-level functions they call take explicit paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from mutscape.operators import score_stats as ss
from mutscape.operators import structures as st
from mutscape.operators import variants as vr
from mutscape.operators.ordering import global_row_number
from mutscape.operators.ranking import SCORE_COLS, labelled
from mutscape.operators.ranking import global_rank as rank_scores
from mutscape.operators.ranking import per_protein_extremes as protein_extremes
from mutscape.operators.ranking import select_extremes as extremes
from mutscape.operators.ranking import selection_order
from mutscape.plans.prioritize import run_prioritize, write_selection
from mutscape.session import materialize, new_scratch_path
from mutscape.sources import fasta as fa
from mutscape.sources import pdb
from mutscape.sources import scores as sc
from mutscape.sources.binding import overview_ingest as ingest_overview
from mutscape.sources.binding import residue_binding_ingest as ingest_residues


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def proteins_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fa.ingest_proteins(table(spark, tables_dir, "fasta_lines"))


def current_of(
    spark: SparkSession, tables_dir: str, proteins: DataFrame | None = None, stored: bool = False
) -> DataFrame:
    """The current-score table; ``stored`` writes it once for jobs that read it twice."""
    proteins = proteins if proteins is not None else proteins_of(spark, tables_dir)
    current = sc.current_scores(table(spark, tables_dir, "score_rows"), proteins)
    return materialize(current, "current-scores") if stored else current


def valid_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.valid_rows(table(spark, tables_dir, "score_rows"), proteins_of(spark, tables_dir))


def atoms_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pdb.parse_atoms(table(spark, tables_dir, "pdb_lines"))


def chain_a_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.chain_residues(atoms_of(spark, tables_dir), "A")


# ------------------------------------------------------------------------ FASTA intake


def fasta_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein table: one row per distinct id, last sequence at the first place."""
    return proteins_of(spark, tables_dir)


def fasta_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fa.duplicate_ids(table(spark, tables_dir, "fasta_lines"))


def fasta_empty_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fa.empty_records(table(spark, tables_dir, "fasta_lines"))


def fasta_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fa.file_summary(table(spark, tables_dir, "fasta_lines"))


def sequence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vr.sequence_stats(proteins_of(spark, tables_dir))


def residue_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vr.residue_explode(proteins_of(spark, tables_dir))


def canonical_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vr.canonical_residues(vr.residue_explode(proteins_of(spark, tables_dir)))


def saturation_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vr.variants_of_proteins(proteins_of(spark, tables_dir))


# ------------------------------------------------------------------------ scores


def score_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate delivered scores; write quarantine and current tables; return current."""
    out = new_scratch_path(spark, "score-ingest")
    return sc.ingest_scores(table(spark, tables_dir, "score_rows"), proteins_of(spark, tables_dir), out)


def score_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.quarantine(table(spark, tables_dir, "score_rows"), proteins_of(spark, tables_dir))


def score_lookup(spark: SparkSession, tables_dir: str, require_complete: bool = False) -> DataFrame:
    proteins = proteins_of(spark, tables_dir)
    variants = vr.variants_of_proteins(proteins)
    missing = ss.unscored_variants(variants, current_of(spark, tables_dir, proteins), proteins)
    if require_complete:
        ss.require_complete(missing)
    return missing


def score_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    proteins = proteins_of(spark, tables_dir)
    return ss.score_coverage(proteins, current_of(spark, tables_dir, proteins))


SCORE_CSV = "saprot_mut_effect.csv"
SORTED_SCORE_CSV = "saprot_mut_effect.sorted.csv"


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.run_summary(table(spark, tables_dir, "score_rows"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.late_arrivals(table(spark, tables_dir, "score_rows"))


def rescore_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.rescore_drift(valid_of(spark, tables_dir))


def run_score_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.run_score_agreement(valid_of(spark, tables_dir))


def score_file_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.score_file_integrity(table(spark, tables_dir, "score_rows"))


def distinct_variants_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.distinct_variants_approx(table(spark, tables_dir, "score_rows"))


def protein_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.protein_score_profile(current_of(spark, tables_dir))


def position_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.position_tolerance(current_of(spark, tables_dir))


def substitution_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.substitution_matrix(current_of(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.score_histogram(current_of(spark, tables_dir))


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.score_quantiles(current_of(spark, tables_dir))


def confidence_band_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.confidence_bands(current_of(spark, tables_dir), chain_a_of(spark, tables_dir))


# ------------------------------------------------------------------------ ranking and selection


def global_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    proteins = proteins_of(spark, tables_dir)
    ranked = rank_scores(current_of(spark, tables_dir, proteins), proteins)
    return ranked.select("protein_id", "position", "wt_aa", "mut_aa", "mutation", "saprot_score", "saprot_rank")


def select_extremes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Both tails with mutant ids and sequences; also written as selection CSV and FASTA."""
    proteins = proteins_of(spark, tables_dir)
    selected = materialize(extremes(current_of(spark, tables_dir, proteins, stored=True), proteins, n), "selected")
    write_selection(selected, new_scratch_path(spark, "selection"))
    return selected


def per_protein_extremes(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return protein_extremes(current_of(spark, tables_dir, stored=True), n)


# ------------------------------------------------------------------------ whole runs


def prioritize(spark: SparkSession, tables_dir: str, n: int = 10, strict: bool = False) -> DataFrame:
    """The whole run over imported scores and overview rows (46 columns).

    Proteins without a structure, or whose structure differs in length, are set aside
    (listed in the run's ``offenders`` table) rather than stopping the run; pass
    ``strict=True`` to stop on the first such protein instead.
    """
    return run_prioritize(
        table(spark, tables_dir, "fasta_lines"),
        table(spark, tables_dir, "pdb_lines"),
        table(spark, tables_dir, "score_rows"),
        table(spark, tables_dir, "binding_overview"),
        new_scratch_path(spark, "prioritize"),
        n=n,
        strict=strict,
    )


def prioritize_originals_only(spark: SparkSession, tables_dir: str, n: int = 10, strict: bool = False) -> DataFrame:
    return run_prioritize(
        table(spark, tables_dir, "fasta_lines"),
        table(spark, tables_dir, "pdb_lines"),
        table(spark, tables_dir, "score_rows"),
        table(spark, tables_dir, "binding_overview"),
        new_scratch_path(spark, "prioritize-originals"),
        n=n,
        strict=strict,
        mutant_binding=False,
    )


# ------------------------------------------------------------------------ structures


def structure_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pdb.structure_catalog(table(spark, tables_dir, "pdb_lines"))


def structure_atoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return atoms_of(spark, tables_dir)


def chain_residues(spark: SparkSession, tables_dir: str, chain: str = "A") -> DataFrame:
    return st.chain_residues(atoms_of(spark, tables_dir), chain)


def structure_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.structure_confidence(atoms_of(spark, tables_dir))


def low_confidence_positions(spark: SparkSession, tables_dir: str, threshold: float = 70.0) -> DataFrame:
    return st.low_confidence_positions(chain_a_of(spark, tables_dir), threshold)


def structure_aware_sequence(spark: SparkSession, tables_dir: str, mask: bool = False, threshold: float = 70.0) -> DataFrame:
    return st.structure_aware_sequence(
        chain_a_of(spark, tables_dir), table(spark, tables_dir, "struct_tokens"), mask, threshold
    )


def structure_token_mask_stats(spark: SparkSession, tables_dir: str, threshold: float = 70.0) -> DataFrame:
    """Per protein, structure tokens hidden because they are missing versus masked by confidence."""
    return st.token_mask_stats(chain_a_of(spark, tables_dir), table(spark, tables_dir, "struct_tokens"), threshold)


def missing_structures(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Proteins without a structure file; ``strict`` fails on any, naming the first ten."""
    missing = st.missing_structures(proteins_of(spark, tables_dir), structure_catalog(spark, tables_dir))
    if strict:
        st.fail_on_missing(missing)
    return missing


def length_mismatch(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Proteins whose sequence and chain-A structure lengths differ; ``strict`` fails on any."""
    mismatch = st.length_mismatch(
        proteins_of(spark, tables_dir), structure_catalog(spark, tables_dir), chain_a_of(spark, tables_dir)
    )
    if strict:
        st.fail_on_mismatch(mismatch)
    return mismatch


def structure_sequence_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.sequence_agreement(proteins_of(spark, tables_dir), chain_a_of(spark, tables_dir))


def structure_chain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "pdb_lines")
    return st.chain_summary(pdb.parse_atoms(lines), pdb.hetero_line_counts(lines))


def token_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.token_length_check(table(spark, tables_dir, "struct_tokens"), atoms_of(spark, tables_dir))


def pdb_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pdb.record_counts(table(spark, tables_dir, "pdb_lines"))


# ------------------------------------------------------------------------ binding


def overview_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    overview = table(spark, tables_dir, "binding_overview")
    if not overview.limit(1).collect():
        raise ValueError("binding overview holds no rows")
    return ingest_overview(overview)


def residue_binding_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residue rows of non-conflicting sequences; conflicting ones go to a side table."""
    rows, conflicts = ingest_residues(table(spark, tables_dir, "binding_residues"))
    conflicts.write.mode("overwrite").parquet(new_scratch_path(spark, "binding-conflicts"))
    return rows


# ------------------------------------------------------------------------ predictors


def prioritize_with_models(spark: SparkSession, tables_dir: str, n: int = 10, strict: bool = False) -> DataFrame:
    """The whole run with the stand-in scorer and binding predictor in place of imported tables."""
    from mutscape.plans.with_models import run_with_models

    return run_with_models(
        table(spark, tables_dir, "fasta_lines"),
        table(spark, tables_dir, "pdb_lines"),
        table(spark, tables_dir, "struct_tokens"),
        new_scratch_path(spark, "prioritize-models"),
        n=n,
        strict=strict,
    )
