"""Prediction jobs with a user's own models, and what happens when those fail or are stopped.

Proteins, models and answers are made up for the tests.
"""

import json
import os
import uuid

import numpy as np
import pandas as pd
import pytest

from mutscape.functions.alphabet import AMINO_ACIDS
from mutscape.operators.variants import variants_of_proteins
from mutscape.plans import predictions
from mutscape.plans import queries as q
from tests.conftest import lines_df
from tests.test_jobs import zero_scores

INPUTS = "protein_id string, protein_ord long, sequence string, combined_seq string"
CURRENT = "protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double"


def proteins(spark, count=8, sequence="ACXD"):
    rows = [(f"p{i}", i, sequence, "".join(c + "#" for c in sequence)) for i in range(count)]
    return spark.createDataFrame(rows, INPUTS)


def recording_scorer(log, broken=None, spoil=None):
    """A model that writes down what it is asked, fails at one protein, or spoils its answers."""

    def factory():
        def predict(batch):
            rows = []
            for protein, positions in zip(batch.protein_id, batch.positions):
                if protein == broken:
                    raise RuntimeError("the model broke down")
                with open(os.path.join(log, uuid.uuid4().hex), "w") as out:
                    json.dump([protein, [int(p) for p in positions]], out)
                rows += [(protein, p, m, p + ord(m) / 100) for p in positions for m in AMINO_ACIDS]
            answers = pd.DataFrame(rows, columns=["protein_id", "position", "mut_aa", "saprot_score"])
            return spoil(answers) if spoil else answers

        return predict

    return factory


def asked(log):
    return sorted(json.load(open(os.path.join(log, f))) for f in os.listdir(log))


def test_a_stopped_run_asks_nothing_twice(spark, tmp_path):
    inputs = proteins(spark)
    current = spark.createDataFrame([("p0", p, w, m, f"{w}{p}{m}", -1.0) for p, w in [(1, "A"), (2, "C")] for m in AMINO_ACIDS if m != w][:-1], CURRENT)
    logs = [tmp_path / name for name in ("first", "second", "third")]
    for log in logs:
        log.mkdir()
    answers = str(tmp_path / "answers")

    def run(log, broken=None):
        return predictions.fill_gaps(current, inputs, recording_scorer(str(log), broken), "v1", answers, 16).collect()

    group = {r.protein_id: r.g for r in inputs.selectExpr("protein_id", "pmod(xxhash64(protein_id), 16) AS g").collect()}
    last = max(group, key=group.get)
    with pytest.raises(Exception, match="broke down"):
        run(logs[0], broken=last)
    rows = run(logs[1])
    stored = {r.protein_id for r in predictions.read_parts(spark, answers, predictions.SCORES).collect()}
    again = {a[0] for a in asked(logs[0])} & {a[0] for a in asked(logs[1])}
    assert stored == set(group) and all(group[p] == group[last] for p in again) and len(asked(logs[0])) > 1
    questions = dict(asked(logs[0]) + asked(logs[1]))
    assert questions["p0"] == [2, 4] and all(questions[f"p{i}"] == [1, 2, 4] for i in range(1, 8))

    assert sorted(run(logs[2])) == sorted(rows) and asked(logs[2]) == []
    wanted = {(r.protein_id, r.mutation) for r in variants_of_proteins(inputs).collect()}
    assert len(rows) == len(wanted) and {(r.protein_id, r.mutation) for r in rows} == wanted
    given = {(r.protein_id, r.mutation) for r in current.collect()}
    assert all((r.source == "delivered") == ((r.protein_id, r.mutation) in given) for r in rows)
    assert all(r.saprot_score == (-1.0 if r.source == "delivered" else r.position + ord(r.mut_aa) / 100) for r in rows)


def test_complete_scores_agrees_with_its_parts(spark, sf01):
    rows = {(r.protein_id, r.mutation): (r.saprot_score, r.source) for r in predictions.complete_scores(spark, sf01).collect()}
    delivered = {(r.protein_id, r.mutation): r.saprot_score for r in q.score_ingest(spark, sf01).collect()}
    predicted = {(r.protein_id, r.mutation): r.saprot_score for r in predictions.score_substitutions(spark, sf01).collect()}
    gaps = {(r.protein_id, r.mutation) for r in q.score_lookup(spark, sf01).collect()} & set(predicted)
    assert rows == {k: (v, "delivered") for k, v in delivered.items()} | {k: (predicted[k], "predicted") for k in gaps}


def test_completing_scores_parses_odd_structures_once(spark, tmp_path, monkeypatch):
    """Structures of another length, missing ones, and missing or repeated token strings."""
    atom = "ATOM      1  CA  {} A   {}      11.104  13.207   2.100  1.00 91.50           C"
    structures = {"p1": ["ALA"], "p2": ["ALA", "CYS"], "short": ["ALA"], "plain": ["ALA"], "stray": ["ALA"]}
    tables = {
        "fasta_lines": lines_df(spark, ">p1\nA\n>p2\nAC\n>short\nAA\n>plain\nA\n>none\nA"),
        "struct_tokens": spark.createDataFrame([("p2", "A", "ac"), ("p2", "A", "ac"), ("plain", "A", None)], "protein_id string, chain string, token_seq string"),
        "score_rows": zero_scores(spark),
    }
    for name, letters in structures.items():
        lines = lines_df(spark, "\n".join(atom.format(r, i) for i, r in enumerate(letters, 1)), f"{name}.pdb")
        tables["pdb_lines"] = tables["pdb_lines"].union(lines) if "pdb_lines" in tables else lines
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    given = []
    fill = predictions.fill_gaps
    monkeypatch.setattr(predictions, "fill_gaps", lambda current, inputs, *rest: given.append(inputs) or fill(current, inputs, *rest))
    found = predictions.complete_scores(spark, str(tmp_path), out_dir=str(tmp_path / "out")).groupBy("protein_id", "source").count().collect()
    assert {tuple(r) for r in found} == {("p1", "delivered", 19), ("p2", "predicted", 38), ("plain", "predicted", 19)}
    assert {r.protein_id: r.combined_seq for r in given[0].collect()} == {"p1": "A#", "p2": "AaCc", "plain": "A#"}
    offenders = spark.read.parquet(str(tmp_path / "out" / "offenders")).collect()
    assert {(r.protein_id, r.reason) for r in offenders} == {("short", "length_mismatch"), ("none", "missing_structure")}
    assert not [f for f in given[0].inputFiles() if "pdb_lines" in f]


def test_binding_covers_proteins_and_mutants_whatever_the_batch(spark, sf01):
    rows = sorted(predictions.predict_binding(spark, sf01).collect())
    assert rows == sorted(predictions.predict_binding(spark, sf01, batch_size=1).collect())
    found = {}
    for r in rows:
        found.setdefault(r.seq_id, []).append(r.aa)
    wanted = {r.protein_id: r.sequence for r in q.fasta_ingest(spark, sf01).collect() if r.sequence}
    wanted |= {r.gpsite_id: r.mutant_sequence for r in q.select_extremes(spark, sf01).collect()}
    assert {k: "".join(v) for k, v in found.items()} == wanted
