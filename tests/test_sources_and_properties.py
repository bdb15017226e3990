"""File readers, predictor forms and ordering primitives against brute force."""

import os
import random
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from mutscape.operators.ordering import fill_forward, global_row_number, ordinal_within
from mutscape.sources import binding, pdb
from mutscape.sources.fasta import ingest_proteins

LIGANDS = ["DNA", "RNA", "Peptide", "Protein", "ATP", "HEM", "ZN", "CA", "MG", "MN"]


def test_overview_and_residue_tsv_readers(spark):
    folder = tempfile.mkdtemp(prefix="mutscape-tsv-")
    pred = os.path.join(folder, "pred")
    os.makedirs(pred)
    # Made-up predictor output files for the test; columns are looked up by header name.
    header = ["ID", "Length", "pLDDT", "pTM"] + [f"{x}_Binding" for x in LIGANDS]
    with open(os.path.join(pred, "overview.txt"), "w") as fh:
        fh.write("\t".join(reversed(header)) + "\n")
        fh.write("\t".join(reversed(["s1", "3", "81.4", "0.7"] + ["0.1"] * 10)) + "\n")
        fh.write("\t".join(reversed(["s1", "3", "", "0.8"] + ["0.2"] * 10)) + "\n")
    res_header = ["No.", "AA"] + [f"{x}_binding" for x in LIGANDS]
    with open(os.path.join(pred, "s1.txt"), "w") as fh:
        fh.write("\t".join(res_header) + "\n")
        for i, aa in enumerate("MKV", start=1):
            fh.write("\t".join([str(i), aa] + [f"0.{i}0{j}" for j in range(10)]) + "\n")
    over = binding.read_overview_tsv(spark, os.path.join(pred, "overview.txt"))
    current = binding.overview_ingest(over).collect()
    assert len(current) == 1
    row = current[0]
    assert (row.seq_id, row.length, row.plddt, row.ptm, row.dna_binding) == ("s1", 3, None, 0.8, 0.2)
    res = binding.read_residue_tsv(spark, os.path.join(pred, "s1.txt")).orderBy("position").collect()
    assert [(r.seq_id, r.position, r.aa) for r in res] == [("s1", 1, "M"), ("s1", 2, "K"), ("s1", 3, "V")]
    assert res[1].mn_binding == 0.209


def test_structure_catalog_from_dir_lists_names_only(spark):
    folder = tempfile.mkdtemp(prefix="mutscape-pdb-")
    for name in ["P1.pdb", "p2.pdb", "notes.txt"]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("END\n")
    got = sorted(r.protein_id for r in pdb.structure_catalog_from_dir(spark, folder).collect())
    assert got == ["P1", "p2"]


@settings(max_examples=8, deadline=None)
@given(
    scores=st.lists(st.sampled_from([-1.5, -0.0, 0.0, 0.25, 2.0]), min_size=1, max_size=60),
    buckets=st.integers(min_value=1, max_value=7),
)
def test_global_numbering_is_exact_for_any_bucket_count(spark, scores, buckets):
    rows = [(s, i) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "score double, k int")
    ranked = global_row_number(df, ["score", "k"], "rank", num_buckets=buckets).collect()
    expected = {k: r for r, (_, k) in enumerate(sorted(rows, key=lambda x: (x[0], x[1])), start=1)}
    assert {row.k: row.rank for row in ranked} == expected


@settings(max_examples=8, deadline=None)
@given(
    marks=st.lists(st.booleans(), min_size=1, max_size=40),
    block=st.integers(min_value=1, max_value=9),
)
def test_block_fill_and_ordinal_match_brute_force(spark, marks, block):
    rows = [("f", i + 1, f"m{i}" if m else None) for i, m in enumerate(marks)]
    rows += [("g", i + 1, None) for i in range(3)]
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, "file string, n long, marker string")
    filled = {(r.file, r.n): (r.last.v if r.last else None)
              for r in fill_forward(df, ["file"], "n", "marker", "last", block_size=block).collect()}
    expected = {}
    for f in ["f", "g"]:
        current = None
        for _, n, m in sorted(x for x in rows if x[0] == f):
            current = m if m is not None else current
            expected[(f, n)] = current
    assert filled == expected
    numbered = ordinal_within(df, ["file"], [F.col("n").desc()], F.floor(-F.col("n") / block), "ord").collect()
    for r in numbered:
        total = sum(1 for x in rows if x[0] == r.file)
        assert r.ord == total - r.n + 1
