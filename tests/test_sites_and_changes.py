"""Jobs on sites, changed selections and readiness, against reference SQL and on small cases.

All structures, scores and predictions built here are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest

from mutscape.functions.alphabet import BINDING_COLUMNS
from mutscape.operators import space
from mutscape.plans import changes, score_table, site_sql, sites
from mutscape.plans.score_table import compact, current, merge_daily_batches, withdraw
from mutscape.sources.scores import current_scores
from tests.compare import assert_same

CASES = [
    ("withdraw_run", score_table.withdraw_run, site_sql.SCORES_WITHOUT_LAST_RUN_SQL),
    ("selection_changes", changes.selection_changes, site_sql.SELECTION_CHANGES_SQL),
    ("protein_readiness", changes.protein_readiness, site_sql.PROTEIN_READINESS_SQL),
    ("binding_pockets", sites.binding_pockets, site_sql.BINDING_POCKETS_SQL),
    ("sensitive_regions", sites.sensitive_regions, site_sql.SENSITIVE_REGIONS_SQL),
    ("candidate_residues", sites.candidate_residues, site_sql.CANDIDATE_RESIDUES_SQL),
    ("binding_site_changes", sites.binding_site_changes, site_sql.BINDING_SITE_CHANGES_SQL),
    ("paint_structures", sites.paint_structures, site_sql.PAINTED_LINES_SQL),
]

SCORE_SCHEMA = (
    "protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double, run_id string, "
    "file_name string, line_no bigint, scored_at timestamp_ntz, received_at timestamp_ntz"
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, scale, name, job, reference):
    tables = os.path.join(data_dir, scale)
    assert_same(job(spark, tables), tables, reference)


def scores(spark, *rows):
    """Score rows of protein p (sequence AC) from (mutation, score, run, day)."""
    full = []
    for i, (mutation, score, run, day) in enumerate(rows):
        at = dt.datetime(2026, 10, day)
        full.append(("p", int(mutation[1]), mutation[0], mutation[2], mutation, score, run, f"{run}/p.csv", i + 2, at, at))
    return spark.createDataFrame(full, SCORE_SCHEMA)


def test_withdrawing_restores_replaced_scores(spark, out_dir):
    proteins = spark.createDataFrame([("p", "AC", 1)], "protein_id string, sequence string, protein_ord long")
    rows = scores(
        spark, ("A1D", 1.0, "old", 1), ("A1D", 2.0, "bad", 2), ("A1D", 3.0, "bad", 3), ("A1E", 4.0, "bad", 3), ("A1F", 5.0, "old", 4),
        ("A1F", 6.0, "bad", 1), ("A1G", 7.0, "bad", 5), ("A1G", 8.0, "new", 6),
    )
    merge_daily_batches(rows, proteins, out_dir)
    expected = sorted(current_scores(rows.where("run_id <> 'bad'"), proteins).collect())
    assert sorted(withdraw(spark, out_dir, "bad").collect()) == expected
    assert sorted(withdraw(spark, out_dir, "bad").collect()) == expected
    assert sorted(withdraw(spark, out_dir, "never delivered").collect()) == expected
    compact(spark, out_dir)
    assert sorted(current(spark, out_dir).collect()) == expected
    more = scores(spark, ("A1D", 9.0, "bad", 9), ("A1H", 9.0, "new", 9))
    after = merge_daily_batches(more, proteins, out_dir).collect()
    assert {r.mutation: r.saprot_score for r in after} == {"A1D": 1.0, "A1F": 5.0, "A1G": 8.0, "A1H": 9.0}
    assert [r.mutation for r in withdraw(spark, out_dir, "new").collect() if r.run_id == "new"] == []


def test_withdrawing_after_compaction_still_finds_the_older_score(spark, out_dir):
    proteins = spark.createDataFrame([("p", "AC", 1)], "protein_id string, sequence string, protein_ord long")
    merge_daily_batches(scores(spark, ("A1D", 1.0, "old", 1), ("A1D", 2.0, "bad", 2)), proteins, out_dir)
    compact(spark, out_dir)
    assert [r.saprot_score for r in withdraw(spark, out_dir, "bad").collect()] == [1.0]


def test_nothing_received_before_the_cut(spark):
    proteins = spark.createDataFrame([("p", "AC", 1)], "protein_id string, sequence string, protein_ord long")
    found = changes.compare_selections(scores(spark, ("A1D", 1.0, "r", 1), ("A1E", 2.0, "r", 2)), proteins, 1, 30).collect()
    assert {(r.mutation, r.selection_group, r.change, r.rank_before, r.score_before) for r in found} == {
        ("A1D", "low_score", "entered", None, None), ("A1E", "high_score", "entered", None, None)
    }


def test_digest_tells_order_and_letters_apart(spark):
    rows = [("same", 3, "A"), ("same", 70000, "CD"), ("same", 9, "B"), ("turned", 1, "B"), ("turned", 2, "A"), ("turned", 3, "CD"), ("none", 1, "")]
    digests = {r.seq_id: r for r in changes.sequence_digests(spark.createDataFrame(rows, "seq_id string, position int, aa string")).collect()}
    whole = spark.createDataFrame([("ABCD",), ("BACD",), ("",)], "s string").select(changes.digest_of("s").alias("d")).collect()
    assert (digests["same"].digest, digests["turned"].digest) == (whole[0].d, whole[1].d)
    assert digests["same"].letters == 4 and whole[0].d != whole[1].d and whole[2].d == 0 and "none" not in digests


def test_regions_and_pockets_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for protein in ("a", "b"):
        for position in range(1, 121):
            place = [0.0, 0.0, 0.0] if position % 9 == 0 else [round(rng.uniform(-20, 20), 3) for _ in range(3)]
            rows.append((protein, position, "zn" if position % 3 else "dna", float(position), float(position), *place))
    rows += [("edge", 1, "zn", 1.0, 1.0, 0.1, 0.0, 0.0), ("edge", 2, "zn", 1.0, 1.0, 8.1, 0.0, 0.0), ("edge", 3, "zn", 1.0, 1.0, 16.101, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "protein_id string, position int, ligand string, score double, mean_score double, x double, y double, z double")

    def near(a, b):
        return a[0] == b[0] and sum(round((p - q) * 1000) ** 2 for p, q in zip(a[5:], b[5:])) <= 8000**2

    regions = {(r.protein_id, r.position): (r.neighbours, round(r.region_score, 9)) for r in space.region_means(table).collect()}
    assert regions == {
        tuple(a[:2]): (len(around) - 1, round(sum(b[4] for b in around) / len(around), 9))
        for a in rows for around in [[b for b in rows if near(a, b)]]
    }
    label = {r[:3]: r[1] for r in rows}
    for _ in rows:
        for a in rows:
            label[a[:3]] = min(label[b[:3]] for b in rows if b[2] == a[2] and near(a, b))
    expected = {}
    for (protein, position, ligand), pocket in label.items():
        expected.setdefault((protein, ligand, pocket), []).append(position)
    got = {(r.protein_id, r.ligand, r.pocket): r.positions for r in space.pockets(table).collect()}
    assert got == {k: sorted(v) for k, v in expected.items()} and got["edge", "zn", 1] == [1, 2]
    with pytest.raises(ValueError):
        space.near_places(table, 81)


def test_not_a_number_is_no_binding(spark):
    scores_of = spark.createDataFrame([("p", 1, "A", m, f"A1{m}", s) for m, s in [("C", 1.0), ("D", 1.0)]],
                                      "protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double")
    nothing = [None] * (len(BINDING_COLUMNS) - 2)
    schema = "seq_id string, position int, aa string, " + ", ".join(f"{c} double" for c in BINDING_COLUMNS)
    residues = spark.createDataFrame([], "protein_id string, position int, plddt double")
    only_nan = spark.createDataFrame([("p", 1, "A", float("nan"), 0.4, *nothing)], schema)
    assert sites.nominate_residues(scores_of, only_nan, residues, 0.5).collect() == []
    found = sites.nominate_residues(scores_of, spark.createDataFrame([("p", 1, "A", float("nan"), 0.5, *nothing)], schema), residues, 0.5).collect()
    assert [(r.lowest_mut, r.highest_mut, r.ligands, r.binding, r.plddt) for r in found] == [("C", "C", ["rna"], 0.5, None)]
