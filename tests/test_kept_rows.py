"""Rows that are easily lost: late deliveries, unreadable numbers, files of equal name."""

import datetime as dt
import os
import tempfile
from mutscape.operators import score_stats, structures
from mutscape.plans.score_table import compact, merge_daily_batches
from mutscape.sources import binding, fasta
from tests.conftest import lines_df
from tests.test_jobs import SCORE_SCHEMA


def score(hour, mut, value, run="r1", position=1):
    at = dt.datetime(2026, 11, 1, hour)
    return ("p1", position, "A", mut, f"A{position}{mut}", value, run, f"{run}/p1.csv", hour + 1, at, at)


def test_a_day_delivered_in_parts_is_merged_whole(spark, out_dir):
    proteins = fasta.ingest_proteins(lines_df(spark, ">p1\nAA"))
    merge = lambda *rows: {r.mutation: r.saprot_score for r in merge_daily_batches(spark.createDataFrame(rows, SCORE_SCHEMA), proteins, out_dir).collect()}
    first, second, third = score(9, "C", -1.0), score(15, "D", -2.0), score(18, "C", -3.0)
    assert merge(score(8, "C", None)) == {}
    assert merge(first) == {"A1C": -1.0}
    assert merge(first, second) == {"A1C": -1.0, "A1D": -2.0}
    compact(spark, out_dir)
    assert merge(third) == {"A1C": -3.0, "A1D": -2.0}
    assert merge(first, second, third) == {"A1C": -3.0, "A1D": -2.0}


def test_residues_without_readable_numbers_stay(spark):
    rows = [("p1", 1, "A", None, "", None, "GLY", 80.0), ("p1", 1, "A", 5, "", None, "ALA", 90.0), ("p1", 1, "A", 6, "", 7, "CYS", 70.0)]
    atoms = spark.createDataFrame(
        rows, "protein_id string, model int, chain string, res_seq int, ins_code string, serial int, res_name string, plddt double"
    )
    found = structures.chain_residues(atoms).orderBy("position").collect()
    assert [(r.position, r.aa) for r in found] == [(1, "G"), (2, "A"), (3, "C")]


def test_runs_with_equal_scores_have_no_correlation(spark):
    rows = [score(1, "C", 1.0), score(1, "D", 1.0), score(2, "C", 2.0, "r2"), score(2, "D", 3.0, "r2")]
    found = score_stats.run_score_agreement(spark.createDataFrame(rows, SCORE_SCHEMA)).first()
    assert (found.shared, found.mean_abs_diff, found.pearson) == (2, 1.5, None)
