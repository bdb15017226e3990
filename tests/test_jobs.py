"""Whole runs on hand-built inputs, rerunnable merges, streaming, sinks and sketches."""

import csv
import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from mutscape.functions.alphabet import AMINO_ACIDS
from mutscape.operators import score_stats as ss
from mutscape.plans import queries as q
from mutscape.plans.prioritize import MERGED_COLUMNS, ORIGINALS_ONLY_COLUMNS, run_prioritize
from mutscape.plans.score_table import compact, merge_daily_batches
from mutscape.sources import fasta as fa
from mutscape.sources import scores as sc
from mutscape.streaming.score_stream import run_current_score_stream
from tests.conftest import lines_df

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)

SCORE_SCHEMA = (
    "protein_id string, position int, wt_aa string, mut_aa string, mutation string, "
    "saprot_score double, run_id string, file_name string, line_no bigint, "
    "scored_at timestamp_ntz, received_at timestamp_ntz"
)
OVERVIEW_SCHEMA = (
    "seq_id string, length int, plddt double, ptm double, "
    + ", ".join(f"{k}_binding double" for k in ["dna", "rna", "peptide", "protein", "atp", "hem", "zn", "ca", "mg", "mn"])
    + ", file_name string, line_no int"
)


def one_residue_structure(protein_id="p1"):
    # A made-up single-residue (alanine) structure file for the test.
    atom = "ATOM      1  CA  ALA A   1      11.104  13.207   2.100  1.00 91.50           C"
    return [(f"{protein_id}.pdb", 1, atom), (f"{protein_id}.pdb", 2, "END")]


def zero_scores(spark, protein_id="p1"):
    rows = [
        (protein_id, 1, "A", m, f"A1{m}", 0.0, "run-1", "run-1/p1.csv", i + 2, T0, T0)
        for i, m in enumerate(a for a in AMINO_ACIDS if a != "A")
    ]
    return spark.createDataFrame(rows, SCORE_SCHEMA)


def overview_rows(spark, ids):
    rows = [(i, 1, None, None, *[0.5] * 10, "gpsite_original/x/pred/overview.txt", n + 2) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, OVERVIEW_SCHEMA)


def run_single(spark, n, mutant_binding=True, overview_ids=("p1",)):
    fasta_lines = lines_df(spark, ">p1\nA")
    pdb = spark.createDataFrame(one_residue_structure(), "file_name string, line_no int, line string")
    out = tempfile.mkdtemp(prefix="mutscape-run-")
    return run_prioritize(
        fasta_lines, pdb, zero_scores(spark), overview_rows(spark, overview_ids), out, n=n,
        mutant_binding=mutant_binding,
    ), out


def test_ties_follow_alphabet_in_both_tails(spark):
    merged, _ = run_single(spark, 2)
    sel = merged.filter(F.col("selection_group").isNotNull()).orderBy("selection_group", "selection_rank").collect()
    got = {(r.selection_group, r.selection_rank): r.mutation for r in sel}
    assert got == {("low_score", 1): "A1C", ("low_score", 2): "A1D", ("high_score", 1): "A1Y", ("high_score", 2): "A1W"}
    assert merged.columns == MERGED_COLUMNS
    assert merged.count() == 19


def test_overlapping_tails_double_rows_with_one_rank(spark):
    merged, _ = run_single(spark, 10)
    rows = merged.collect()
    assert len(rows) == 20
    both = [r for r in rows if r.mutation == "A1M"]
    assert {r.selection_group for r in both} == {"low_score", "high_score"}
    assert {r.saprot_rank for r in both} == {10}
    assert sorted({r.saprot_rank for r in rows}) == list(range(1, 20))


def test_n_larger_than_variants(spark):
    merged, out = run_single(spark, 25)
    assert merged.count() == 38
    selected = spark.read.option("header", True).csv(f"{out}/selected_mutants.csv")
    assert selected.count() == 38


def test_nothing_selected_keeps_all_ranked_rows(spark):
    merged, _ = run_single(spark, 0)
    assert merged.count() == 19
    assert merged.columns == MERGED_COLUMNS
    assert merged.filter(F.col("selection_group").isNotNull()).count() == 0


def test_originals_only_has_twenty_columns(spark):
    merged, out = run_single(spark, 2, mutant_binding=False)
    assert merged.columns == ORIGINALS_ONLY_COLUMNS
    assert merged.count() == 19
    assert spark.read.option("header", True).csv(f"{out}/selected_mutants.csv").count() == 4


def test_missing_mutant_overview_gives_null_mutant_and_delta(spark):
    merged, _ = run_single(spark, 1)
    low = merged.filter(F.col("selection_group") == "low_score").collect()[0]
    assert low.gpsite_mutant_id == "p1_A1C_low_score"
    assert low.mutant_DNA_Binding is None and low.delta_DNA_Binding is None
    assert low.original_DNA_Binding == 0.5
    assert low.original_pLDDT is None


def test_strict_run_stops_on_missing_structure(spark):
    import pytest

    from mutscape.operators.structures import StructureValidationError

    fasta_lines = lines_df(spark, ">p1\nA\n>p2\nC")
    pdb = spark.createDataFrame(one_residue_structure(), "file_name string, line_no int, line string")
    with pytest.raises(StructureValidationError, match="p2"):
        run_prioritize(fasta_lines, pdb, zero_scores(spark), overview_rows(spark, ["p1"]), tempfile.mkdtemp(), n=1)
    merged = run_prioritize(
        fasta_lines, pdb, zero_scores(spark), overview_rows(spark, ["p1"]), tempfile.mkdtemp(), n=1, strict=False
    )
    assert merged.count() == 19
    assert merged.filter(F.col("protein_id") == "p2").count() == 0


def test_merge_and_stream_equal_ingest_and_resume(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = q.table(spark, tables, "score_rows")
    proteins = fa.ingest_proteins(q.table(spark, tables, "fasta_lines"))
    expected = sorted(tuple(r) for r in sc.current_scores(rows, proteins).collect())

    table_dir = tempfile.mkdtemp(prefix="mutscape-merge-")
    days = sorted(r.d for r in rows.select(F.to_date("received_at").alias("d")).distinct().collect())
    first_half = rows.filter(F.to_date("received_at") <= F.lit(days[len(days) // 2]))
    merge_daily_batches(first_half, proteins, table_dir)
    compact(spark, table_dir)
    done = sorted(tuple(r) for r in merge_daily_batches(rows, proteins, table_dir).collect())
    again = sorted(tuple(r) for r in merge_daily_batches(rows, proteins, table_dir).collect())
    assert done == expected and again == expected
    compact(spark, table_dir)
    assert sorted(tuple(r) for r in merge_daily_batches(rows, proteins, table_dir).collect()) == expected

    # Arrival files: the score rows split by day of receipt, written for this test.
    source = tempfile.mkdtemp(prefix="mutscape-arrivals-")
    out = tempfile.mkdtemp(prefix="mutscape-stream-")
    first_half.write.mode("append").parquet(source)
    run_current_score_stream(spark, source, proteins, out, files_per_batch=2)
    rows.filter(F.to_date("received_at") > F.lit(days[len(days) // 2])).write.mode("append").parquet(source)
    streamed = sorted(tuple(r) for r in run_current_score_stream(spark, source, proteins, out).collect())
    assert streamed == expected
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == sc.quarantine(rows, proteins).count()


def test_approximate_summaries_within_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    current = q.current_of(spark, tables)
    scores = sorted(r.saprot_score for r in current.collect())
    m = len(scores)
    for r in ss.score_quantiles(current).collect():
        target = max(1, -(-int(r.q * m * 1_000_000) // 1_000_000))
        lo = sum(1 for s in scores if s < r.score) + 1
        hi = sum(1 for s in scores if s <= r.score)
        assert lo - 0.001 * m - 1 <= target <= hi + 0.001 * m + 1
    rows = q.table(spark, tables, "score_rows")
    exact = {
        r.run_id: r.n
        for r in rows.groupBy("run_id").agg(F.count_distinct("protein_id", "position", "mut_aa").alias("n")).collect()
    }
    for r in ss.distinct_variants_approx(rows).collect():
        assert abs(r.variants - exact[r.run_id]) <= 0.05 * exact[r.run_id]
