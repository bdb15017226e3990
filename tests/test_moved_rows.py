"""What large jobs move and keep: rows that need not be moved stay where they are.

All rows here are made up for the tests.
"""

import os

from mutscape.operators.ranking import SELECTED_SCHEMA
from mutscape.operators.score_stats import score_file_integrity
from mutscape.plans import queries as q
from mutscape.plans.prioritize import merge_in_rank_order, merge_results
from mutscape.plans.ranked_table import merge_ranked
from mutscape.sources.binding import OVERVIEW_COLUMNS
from mutscape.sources.fasta import ingest_proteins
from mutscape.sources.scores import with_reason
from mutscape.streaming.score_stream import run_current_score_stream
from tests.conftest import lines_df
from tests.test_jobs import zero_scores


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_ranked_rows_stay_for_the_selection(spark, capsys):
    ranked = spark.createDataFrame(
        [("p", 1, "A", m, f"A1{m}", 0.5, rank) for rank, m in enumerate("CDE", 1)],
        "protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double, saprot_rank long",
    )
    chosen = [("p", 1, "A", "D", "A1D", 0.5, group, 1, "m", "m", "D") for group in ("high_score", "low_score")]
    selected = spark.createDataFrame(chosen, SELECTED_SCHEMA)
    types = {"seq_id": "string", "length": "int"}
    overview = spark.createDataFrame(
        [tuple({"seq_id": "p", "length": 1}.get(c, 0.5) for c in OVERVIEW_COLUMNS)], ", ".join(f"{c} {types.get(c, 'double')}" for c in OVERVIEW_COLUMNS)
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not [j for j in plan_of(merge_results(ranked, selected, overview), capsys).split("SortMergeJoin")[1:] if "position" in j.split("\n")[0]]
        rows = merge_in_rank_order(ranked, selected, overview, 3).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [(r.saprot_rank, r.mutation, r.selection_group) for r in rows] == [
        (1, "A1C", None), (2, "A1D", "low_score"), (2, "A1D", "high_score"), (3, "A1E", None)
    ]


def test_score_stream_keeps_no_state(spark, tmp_path):
    zero_scores(spark).write.parquet(str(tmp_path / "in"))
    proteins = ingest_proteins(lines_df(spark, ">p1\nA"))
    assert run_current_score_stream(spark, str(tmp_path / "in"), proteins, str(tmp_path / "out")).count() == 19
    assert not os.path.exists(tmp_path / "out" / "_checkpoints" / "current" / "state")


def test_score_stream_merges_a_variant_once_for_all_batches(spark, tmp_path):
    first = zero_scores(spark)
    later = first.selectExpr("* except (saprot_score, scored_at)", "1D AS saprot_score", "scored_at + INTERVAL 1 DAY AS scored_at")
    first.unionByName(later).coalesce(1).write.parquet(str(tmp_path / "in"))
    proteins = ingest_proteins(lines_df(spark, ">p1\nA"))
    current = run_current_score_stream(spark, str(tmp_path / "in"), proteins, str(tmp_path / "out"))
    assert [r.saprot_score for r in current.collect()] == [1.0] * 19
    assert spark.read.parquet(str(tmp_path / "out" / "updates")).count() == 38


def test_sequences_are_measured_once_per_protein(spark, capsys):
    checked = with_reason(zero_scores(spark), ingest_proteins(lines_df(spark, ">p1\nA")))
    assert {r.reason for r in checked.collect()} == {None}
    plan = plan_of(checked, capsys)
    assert "length(sequence" in plan and "length(_seq" not in plan


def test_lines_of_a_file_are_counted_in_words(spark, capsys):
    lines = [1, 2, 2, 63, 64, 65, 200]
    found = score_file_integrity(spark.createDataFrame([("f", n, "r") for n in lines], "file_name string, line_no long, run_id string"))
    assert [tuple(r) for r in found.collect()] == [("f", 7, 6, 1, 200, 194, 1)]
    assert not [part for part in plan_of(found, capsys).split("hashpartitioning(")[1:] if "line_no" in part.split(")")[0]]


def test_ranked_table_stores_no_second_key(spark, tmp_path):
    proteins = ingest_proteins(lines_df(spark, ">p1\nA"))
    assert merge_ranked(zero_scores(spark), proteins, str(tmp_path)).count() == 19
    assert "key" not in spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "parts")).columns


def test_ranked_table_knows_previous_ranks_without_a_join(spark, tmp_path, capsys):
    proteins = ingest_proteins(lines_df(spark, ">p1\nA"))
    first = zero_scores(spark)
    later = first.where("mut_aa = 'C'").selectExpr("* except (saprot_score, scored_at, received_at)", "1D AS saprot_score", "scored_at + INTERVAL 1 DAY AS scored_at", "received_at + INTERVAL 1 DAY AS received_at")
    ranks = merge_ranked(first.unionByName(later), proteins, str(tmp_path))
    assert {r.mut_aa: (r.saprot_rank, r.previous_rank) for r in ranks.where("mut_aa IN ('C', 'D', 'Y')").collect()} == {"C": (19, 1), "D": (1, 2), "Y": (18, 19)}
    assert "Join" not in plan_of(ranks, capsys)
