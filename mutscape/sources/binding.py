"""Binding-predictor outputs: sequence-level overview rows and per-residue scores.

Overview rows carry, per sequence id, its length, folding confidence (pLDDT, pTM) and ten
sequence-level binding scores. Per-residue rows carry ten scores per position. Both can
be loaded from the predictor's TSV files or from tables already holding those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.functions.alphabet import BINDING_COLUMNS, LIGANDS

OVERVIEW_COLUMNS = ["seq_id", "length", "plddt", "ptm", *BINDING_COLUMNS]
RESIDUE_COLUMNS = ["seq_id", "position", "aa", *BINDING_COLUMNS]
MUTANT_DIR_MARK = "gpsite_mutants/"


class OverviewError(ValueError):
    """Raised when an expected overview file holds no rows."""


def overview_ingest(overview: DataFrame, expected_files: Sequence[str] | None = None) -> DataFrame:
    """One current row per sequence id: the greatest (file_name, line_no) wins.

    ``source`` is ``mutant`` for rows from the mutant prediction folder, else ``original``.
    With ``expected_files``, fails when any of them contributed no row.
    """
    if expected_files:
        present = {
            r.file_name
            for r in overview.filter(F.col("file_name").isin(list(expected_files)))
            .select("file_name").distinct().collect()
        }
        absent = [f for f in expected_files if f not in present]
        if absent:
            raise OverviewError(f"overview file(s) without rows: {', '.join(absent)}")
    payload = [c for c in OVERVIEW_COLUMNS if c != "seq_id"]
    best = overview.groupBy("seq_id").agg(
        F.max(F.struct("file_name", "line_no", *payload)).alias("_w")
    )
    return best.select(
        "seq_id",
        *[F.col(f"_w.{c}").alias(c) for c in payload],
        F.when(F.col("_w.file_name").contains(MUTANT_DIR_MARK), "mutant")
        .otherwise("original")
        .alias("source"),
    )


def residue_binding_ingest(residues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-residue rows of sequences without conflicts, and the conflicting sequences.

    A sequence conflicts when any of its positions occurs in more than one row. Returns
    ``(rows, conflicts)`` where ``conflicts`` is ``(seq_id, rows)``.
    """
    per_pos = residues.groupBy("seq_id", "position").agg(F.count(F.lit(1)).alias("_c"))
    per_seq = per_pos.groupBy("seq_id").agg(
        F.sum("_c").cast("long").alias("rows"), F.max("_c").alias("_max")
    )
    conflicts = per_seq.filter(F.col("_max") > 1).select("seq_id", "rows")
    clean = residues.join(conflicts.select("seq_id"), "seq_id", "left_anti").select(*RESIDUE_COLUMNS)
    return clean, conflicts


def read_overview_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read predictor overview TSV files (``ID``, ``Length``, ``pLDDT``, ``pTM``,
    ``<Ligand>_Binding``) by header name into overview rows with file and line numbers.

    Line numbers come from the row order within each file (header is line 1).
    """
    from mutscape.sources.text import read_text_lines

    lines = read_text_lines(spark, paths)
    return _tsv_rows(lines, overview=True)


def read_residue_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read per-residue prediction TSV files (``No.``, ``AA``, ``<Ligand>_binding``) into
    residue rows; the sequence id is the file name without folder and extension. Overview
    files in the same folder are left out."""
    from mutscape.sources.text import read_text_lines

    lines = read_text_lines(spark, paths).where(~F.col("file_name").rlike(r"(^|/)overview\.txt$"))
    return _tsv_rows(lines, overview=False)


def _tsv_rows(lines: DataFrame, overview: bool) -> DataFrame:
    """Split TSV lines into fields and pick columns by the file's own header names."""
    fields = lines.withColumn("_f", F.split(F.regexp_replace("line", "\r$", ""), "\t"))
    header = fields.filter(F.col("line_no") == 1).select(
        "file_name", F.transform("_f", lambda h: F.lower(F.trim(h))).alias("_h")
    )
    body = fields.filter((F.col("line_no") > 1) & (F.trim("line") != "")).join(header, "file_name")

    def pick(name: str):
        idx = F.array_position("_h", name.lower())
        return F.when(idx > 0, F.element_at("_f", idx.cast("int")))

    binding = [pick(f"{lig}_binding").try_cast("double").alias(c) for lig, c in zip(LIGANDS, BINDING_COLUMNS)]
    if overview:
        return body.select(
            pick("ID").alias("seq_id"),
            pick("Length").try_cast("int").alias("length"),
            pick("pLDDT").try_cast("double").alias("plddt"),
            pick("pTM").try_cast("double").alias("ptm"),
            *binding,
            "file_name",
            F.col("line_no").cast("int").alias("line_no"),
        )
    return body.select(
        F.regexp_extract("file_name", r"([^/]*?)(\.[^./]*)?$", 1).alias("seq_id"),
        "file_name",
        pick("No.").try_cast("int").alias("position"),
        pick("AA").alias("aa"),
        *binding,
    )
