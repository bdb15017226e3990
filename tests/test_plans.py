"""Physical-plan checks: no global single-task window, no Cartesian product, no Python
on the default path, and map-side work where the job relies on it."""

import os
import tempfile

from mutscape.operators.ranking import global_rank, per_protein_extremes
from mutscape.plans import queries as q
from mutscape.plans.prioritize import run_prioritize


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_rank_has_no_single_partition_exchange(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    proteins = q.proteins_of(spark, tables)
    ranked = global_rank(q.current_of(spark, tables, proteins), proteins)
    plan = plan_of(ranked)
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_default_whole_run_plan_has_no_python_or_cartesian(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    merged = run_prioritize(
        q.table(spark, tables, "fasta_lines"),
        q.table(spark, tables, "pdb_lines"),
        q.table(spark, tables, "score_rows"),
        q.table(spark, tables, "binding_overview"),
        tempfile.mkdtemp(prefix="mutscape-plan-"),
        strict=False,
    )
    plan = plan_of(merged)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, bad


def test_per_protein_top_n_limits_before_the_shuffle(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    df = per_protein_extremes(q.current_of(spark, tables), 3)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    )
    assert "WindowGroupLimit" in text and "Partial" in text


def test_score_merge_combines_map_side(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    current = q.current_of(spark, tables)
    text = current._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    )
    assert text.count("partial_max") >= 1
