"""The whole prioritisation run as one Spark job.

validate structures -> merge or predict scores -> rank globally -> select both tails ->
attach original and mutant binding -> write the result table.

Outputs under ``out_dir``: ``offenders`` (proteins set aside, with the reason), ``scores/current``,
``scores/quarantine`` and ``result`` (Parquet), ``selected_mutants.csv``, ``selected_mutants.fasta`` and
``final_merged.csv`` (directories of ordered part files).

Each step's table is computed once and stored; later steps read it. How that is done is up to a
:class:`Steps` object, so that a run can also keep its steps for a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.functions.alphabet import BINDING_COLUMNS, LIGANDS, LOW_GROUP
from mutscape.functions.columns import strip_ws
from mutscape.operators import inference as inf
from mutscape.operators import structures as st
from mutscape.operators.binding import binding_overview_from_residues
from mutscape.operators.fitting import fit_structures, fitted_inputs
from mutscape.operators.ranking import global_rank, labelled, select_from_ranked, selection_order
from mutscape.session import shuffle_partitions
from mutscape.sources import sinks
from mutscape.sources.binding import OVERVIEW_COLUMNS, overview_ingest
from mutscape.sources.fasta import ingest_proteins
from mutscape.sources.pdb import parse_atoms, structure_catalog
from mutscape.sources.scores import CURRENT_COLUMNS, SCORE_COLUMNS, latest_per_variant, with_reason

SCORE_COLS = ["protein_id", "position", "wt_aa", "mut_aa", "mutation", "saprot_score"]
METRICS = [*[f"{lig}_Binding" for lig in LIGANDS], "Length", "pLDDT", "pTM"]
_METRIC_SOURCES = [*BINDING_COLUMNS, "length", "plddt", "ptm"]
_METRIC_TYPES = [*["double"] * len(LIGANDS), "int", "double", "double"]

ORIGINAL_COLS = [f"original_{m}" for m in METRICS]
SELECTION_COLS = ["selection_group", "selection_rank", "gpsite_mutant_id"]
MUTANT_COLS = [f"mutant_{m}" for m in METRICS]
DELTA_COLS = [f"delta_{lig}_Binding" for lig in LIGANDS]

MERGED_COLUMNS = [*SCORE_COLS, "saprot_rank", *ORIGINAL_COLS, *SELECTION_COLS, *MUTANT_COLS, *DELTA_COLS]
#: Rows of an overview, of some 150 bytes each, that every task may hold.
SMALL_OVERVIEW = 200_000

ORIGINALS_ONLY_COLUMNS = [*SCORE_COLS, "saprot_rank", *ORIGINAL_COLS]


def prefixed_metrics(overview: DataFrame, prefix: str, key: str) -> DataFrame:
    """The 13 metrics of a current overview table as ``<prefix>_<Metric>``, keyed by ``key``."""
    return overview.select(
        F.col("seq_id").alias(key),
        *[
            F.col(src).cast(t).alias(f"{prefix}_{m}")
            for src, m, t in zip(_METRIC_SOURCES, METRICS, _METRIC_TYPES)
        ],
    )


def find_offenders(
    proteins: DataFrame, pdb_lines: DataFrame, chain: str = "A", fit: bool = False, residues: DataFrame | None = None
) -> DataFrame:
    """Proteins without a structure or with one of another length, and the reason.

    With ``fit``, another length is no offence as long as the chain has residues. ``residues`` are
    those of the chain, for callers that have stored them.
    """
    if residues is None:
        residues = st.chain_residues(parse_atoms(pdb_lines), chain)
    catalog = structure_catalog(pdb_lines)
    missing = st.missing_structures(proteins, catalog).withColumn("reason", F.lit("missing_structure"))
    mismatch = st.length_mismatch(proteins, catalog, residues)
    if fit:
        mismatch = mismatch.where("structure_length IS NULL")
    both = missing.unionByName(mismatch.withColumn("reason", F.lit("length_mismatch")), allowMissingColumns=True)
    return both.select("protein_id", "protein_ord", "reason", "sequence_length", "structure_length")


def set_aside(proteins: DataFrame, offenders: DataFrame, strict: bool) -> DataFrame:
    """The proteins without the offenders. Strict: fail if there are any, naming the first."""
    if strict:
        st.fail_on_missing(offenders.where("reason = 'missing_structure'"))
        st.fail_on_mismatch(offenders.where("reason = 'length_mismatch'"))
        return proteins
    return proteins.join(offenders.select("protein_id"), "protein_id", "left_anti")


def validated_proteins(
    proteins: DataFrame, pdb_lines: DataFrame, strict: bool, chain: str, out_dir: str, fit: bool = False, residues: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the offenders to ``<out_dir>/offenders`` and return (fitting proteins, offenders)."""
    find_offenders(proteins, pdb_lines, chain, fit, residues).write.mode("overwrite").parquet(f"{out_dir}/offenders")
    offenders = proteins.sparkSession.read.parquet(f"{out_dir}/offenders")
    return set_aside(proteins, offenders, strict), offenders


def structure_inputs(
    proteins: DataFrame, pdb_lines: DataFrame, tokens: DataFrame, mask: bool = True, chain: str = "A", residues: DataFrame | None = None
) -> DataFrame:
    """Proteins with their structure-aware sequence (only proteins with chain residues).

    ``residues`` are those of the chain, for callers that have stored them.
    """
    if residues is None:
        residues = st.chain_residues(parse_atoms(pdb_lines), chain)
    seqs = st.structure_aware_sequence(residues, tokens, mask=mask, chain=chain)
    return proteins.join(seqs.select("protein_id", "combined_seq"), "protein_id")


def scorer_inputs(proteins: DataFrame, pdb_lines: DataFrame, tokens: DataFrame, mask: bool, chain: str, fit: bool) -> DataFrame:
    """What a scorer is given: with ``fit``, structures fitted to the sequences."""
    if not fit:
        return structure_inputs(proteins, pdb_lines, tokens, mask, chain)
    residues = st.chain_residues(parse_atoms(pdb_lines), chain)
    return fitted_inputs(fit_structures(proteins, residues, tokens, chain))


def predicted_overview(seqs: DataFrame, predictor: inf.PredictorFactory, batch_size: int = 4) -> DataFrame:
    """Per-residue binding predictions summarised to sequence level (top-k means).

    Folding confidence is NULL: the predictors here fold nothing.
    """
    over = binding_overview_from_residues(inf.run_binding(seqs, predictor, batch_size))
    return over.withColumns({c: F.lit(None).cast("double") for c in ("plddt", "ptm")}).select(*OVERVIEW_COLUMNS)


def write_selection(selected: DataFrame, out_dir: str) -> None:
    """Selection CSV (low group first, each by rank) and the mutant FASTA, both overwritten."""
    cols = [f.name for f in selected.schema.fields]
    sinks.write_one_csv(selected, cols, selection_order(), f"{out_dir}/selected_mutants.csv")
    distinct = selected.groupBy("mutant_id").agg(
        F.min(F.struct(
            F.when(F.col("selection_group") == LOW_GROUP, 0).otherwise(1).alias("g"),
            F.col("selection_rank").alias("r"),
            F.col("mutant_sequence").alias("s"),
        )).alias("_o")
    )
    sinks.write_fasta(
        distinct.select("mutant_id", F.col("_o.s").alias("mutant_sequence"), F.col("_o.g").alias("g"), F.col("_o.r").alias("r")),
        "mutant_id", "mutant_sequence", ["g", "r"], f"{out_dir}/selected_mutants.fasta", one_file=True,
    )


def merge_results(
    ranked: DataFrame, selected: DataFrame | None, overview: DataFrame
) -> DataFrame:
    """Join ranked scores with original binding and, when ``selected`` is given, with the
    selection and mutant binding plus mutant-minus-original deltas.

    The original metrics join is a many-to-one equi-join on protein_id; the selection side
    holds at most 2N rows, so it goes to every task and the ranked rows stay where they are.
    A variant in both tails yields two rows.
    """
    original = prefixed_metrics(overview, "original", "protein_id")
    merged = ranked.select(*SCORE_COLS, "saprot_rank").join(original, "protein_id", "left")
    if selected is None:
        return merged.select(*ORIGINALS_ONLY_COLUMNS)
    wanted = overview.join(selected.select(F.col("gpsite_id").alias("seq_id")).distinct(), "seq_id")
    mutant = prefixed_metrics(wanted, "mutant", "gpsite_id")
    sel = selected.select(
        "protein_id", "position", "mut_aa", "selection_group", "selection_rank", "gpsite_id"
    ).join(mutant, "gpsite_id", "left").withColumnRenamed("gpsite_id", "gpsite_mutant_id")
    merged = merged.join(F.broadcast(sel), ["protein_id", "position", "mut_aa"], "left")
    deltas = [
        (F.col(f"mutant_{lig}_Binding") - F.col(f"original_{lig}_Binding")).alias(f"delta_{lig}_Binding")
        for lig in LIGANDS
    ]
    return merged.select(*[c for c in MERGED_COLUMNS if not c.startswith("delta_")], *deltas)


def in_rank_order(merged: DataFrame, ranks: int) -> DataFrame:
    """Sort a result by rank, low before high, over partitions that split the ranks 1 to ``ranks``.

    Ranks are gapless, so equal shares are known without sampling the rows.
    """
    parts = shuffle_partitions(merged.sparkSession)
    part = F.floor((F.col("saprot_rank") - 1) * parts / F.lit(max(ranks, 1))).cast("int")
    return _sort_parts(merged.repartitionById(parts, part))


def _sort_parts(merged: DataFrame) -> DataFrame:
    second = F.col("selection_group") != LOW_GROUP if "selection_group" in merged.columns else F.lit(False)
    return merged.sortWithinPartitions("saprot_rank", F.coalesce(second, F.lit(False)))


def merge_in_rank_order(ranked: DataFrame, selected: DataFrame | None, overview: DataFrame, ranks: int) -> DataFrame:
    """:func:`merge_results` in the order of :func:`in_rank_order`.

    As long as the overview is small enough for every task, the narrow ranked rows are put in order
    and get their metrics afterwards; else the wide merged rows are.
    """
    if overview.limit(SMALL_OVERVIEW + 1).count() > SMALL_OVERVIEW:
        return in_rank_order(merge_results(ranked, selected, overview), ranks)
    narrow = [c for c in SCORE_COLS if c != "mutation"]
    ordered = in_rank_order(ranked.select(*narrow, "saprot_rank"), ranks).select(*[labelled(c) for c in SCORE_COLS], "saprot_rank")
    return _sort_parts(merge_results(ordered, selected, F.broadcast(overview)))


class Steps:
    """Stores the table of each step of a run once, below the run's folder, and its files there."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def table(self, name: str, inputs: list[DataFrame], parameters: list, build: Callable[[], DataFrame], stored: bool = False) -> DataFrame:
        """The result of ``build()``, which depends on ``inputs`` and ``parameters`` alone.

        ``stored`` tells that the result is read from storage already.
        """
        if stored:
            return build()
        rows = build()
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.out_dir}/{name}")
        return rows.sparkSession.read.parquet(f"{self.out_dir}/{name}")

    def files(self, name: str, inputs: list[DataFrame], parameters: list, write: Callable[[str], None]) -> None:
        """Have ``write`` put files that depend on ``inputs`` and ``parameters`` into a folder."""
        write(self.out_dir)


def run_prioritize(
    fasta_lines: DataFrame,
    pdb_lines: DataFrame,
    score_rows: DataFrame | None,
    overview_rows: DataFrame | None,
    out_dir: str,
    n: int = 10,
    strict: bool = True,
    mutant_binding: bool = True,
    chain: str = "A",
    tokens: DataFrame | None = None,
    mask: bool = False,
    scorer: inf.PredictorFactory | None = None,
    predictor: inf.PredictorFactory | None = None,
    batch_size: int = 4,
    score_files: bool = False,
    fit: bool = False,
    steps: Steps | None = None,
) -> DataFrame:
    """Run the whole prioritisation.

    Returns the result table: 46 columns, or 20 when ``mutant_binding`` is off (the
    selection files are still written). Rows are ranked variants, plus one more row for
    each variant selected in both tails when mutant binding is on.

    Without ``score_rows``, ``scorer`` scores all proteins that fit their structure, from structure
    ``tokens`` (protein_id, chain, token_seq) with or without ``mask``. Without ``overview_rows``,
    ``predictor`` predicts binding in batches of ``batch_size``. ``score_files`` also writes the
    normalised FASTA and both score CSVs. With ``fit``, a protein whose structure has another length
    is not set aside: its structure is fitted to the sequence, and masking doesn't apply.
    """
    if (score_rows is None and (scorer is None or tokens is None)) or (overview_rows is None and predictor is None):
        raise ValueError("a run needs score rows or a scorer with tokens, and overview rows or a binding predictor")
    steps = steps or Steps(out_dir)
    lines = ["file_name", "line_no", "line"]
    fasta_lines, pdb_lines = fasta_lines.select(*lines), pdb_lines.select(*lines)
    proteins = steps.table("proteins", [fasta_lines], [], lambda: ingest_proteins(fasta_lines), stored=True)
    offenders = steps.table("offenders", [proteins, pdb_lines], [chain, fit], lambda: find_offenders(proteins, pdb_lines, chain, fit))
    fitting = set_aside(proteins, offenders, strict)

    if score_rows is not None:
        delivered = score_rows.select(*SCORE_COLUMNS)
        checked = steps.table("scores/checked", [delivered, proteins], [], lambda: with_reason(delivered, proteins))
        current = steps.table("scores/current", [checked, offenders], [], lambda: _current_of_fitting(checked, offenders))
        steps.files("scores/quarantine", [checked], [], lambda folder: _write_quarantine(checked, folder))
    else:
        current = steps.table(
            "scores/current", [proteins, offenders, pdb_lines, tokens], [chain, mask, fit, _name(scorer)],
            lambda: inf.run_scorer(scorer_inputs(fitting, pdb_lines, tokens, mask, chain, fit), scorer),
        )
    ranked = steps.table("ranked", [current, proteins], [], lambda: global_rank(current, proteins), stored=True)
    ranks = ranked.count()
    selected = steps.table("selected", [ranked, proteins], [n], lambda: select_from_ranked(ranked, ranks, proteins, n))

    if overview_rows is not None:
        reported = overview_rows.select(*OVERVIEW_COLUMNS, "file_name", "line_no")
        overview = steps.table("overview", [reported], [], lambda: overview_ingest(reported))
    else:
        sequences = fitting.select(F.col("protein_id").alias("seq_id"), "sequence")
        if mutant_binding:
            sequences = sequences.union(selected.select("gpsite_id", "mutant_sequence"))
        overview = steps.table(
            "overview", [proteins, offenders, selected], [mutant_binding, _name(predictor)],
            lambda: predicted_overview(sequences, predictor, batch_size),
        )
    chosen = selected if mutant_binding else None
    result = steps.table(
        "result", [ranked, selected, overview], [mutant_binding], lambda: merge_results(ranked, chosen, overview)
    )

    def write_files(folder: str) -> None:
        write_selection(selected, folder)
        sinks.write_csv(merge_in_rank_order(ranked, chosen, overview, ranks), result.columns, f"{folder}/final_merged.csv")

    def write_score_files(folder: str) -> None:
        sinks.write_fasta(proteins, "protein_id", "sequence", ["protein_ord"], f"{folder}/proteins.fasta")
        sinks.write_ordered_csv(ranked, SCORE_COLS, ["protein_ord", "position", "mut_aa"], f"{folder}/saprot_mut_effect.csv")
        sinks.write_csv(in_rank_order(ranked, ranks), SCORE_COLS, f"{folder}/saprot_mut_effect.sorted.csv")

    steps.files("files", [result, selected], [], write_files)
    if score_files:
        steps.files("score files", [ranked, proteins], [], write_score_files)
    return result


def _name(factory: inf.PredictorFactory) -> str:
    return f"{factory.__module__}.{factory.__qualname__}"


def _current_of_fitting(checked: DataFrame, offenders: DataFrame) -> DataFrame:
    valid = checked.where("reason IS NULL").withColumn("mutation", F.upper(strip_ws("mutation"))).drop("reason")
    return latest_per_variant(valid).select(*CURRENT_COLUMNS).join(offenders.select("protein_id"), "protein_id", "left_anti")


def _write_quarantine(checked: DataFrame, folder: str) -> None:
    invalid = checked.where("reason IS NOT NULL").select(*SCORE_COLUMNS, "reason")
    invalid.write.mode("overwrite").parquet(f"{folder}/scores/quarantine")
