"""Selection of the lowest and highest scores: odd rows, and what is put in order for it.

All proteins and scores here are made up for the tests.
"""

from collections import Counter

from mutscape.operators.ranking import order_high, order_low, select_extremes, with_protein_ord
from mutscape.session import materialize

PROTEINS = "protein_id string, protein_ord long, sequence string"
SCORES = "protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double"


def scores_of(spark, values):
    rows = [(p, i, "A", m, f"A{i}{m}", score) for p, i, m, score in values]
    return spark.createDataFrame(rows, SCORES)


def test_odd_scores_and_proteins_keep_their_places(spark):
    """Missing scores come before all others and NaN after them; both zeros are equal."""
    proteins = spark.createDataFrame(
        [("p1", 1, "AA"), ("p2", 2, "AA"), ("p3", 3, "AA"), ("twice", 4, "AA"), ("twice", 4, "AA"), ("twice", 5, "AA"), (None, 6, "AA"), ("p7", None, "AA")], PROTEINS
    )
    nan = float("nan")
    scores = scores_of(spark, [
        ("p1", 1, "C", 0.0), ("p1", 2, "D", -0.0), ("p1", 2, "E", 7.0), ("p2", 1, "C", -0.0), ("p2", 1, "D", None), ("p2", 2, "E", 7.0), ("p3", 1, "C", None),
        ("p3", 1, "D", nan), ("twice", 1, "C", -3.0), ("twice", 2, "C", 9.0), ("twice", 2, "C", 9.0), (None, 1, "C", -99.0), (None, 1, "C", 99.0),
        ("unknown", 1, "C", -99.0), ("unknown", 1, "D", 99.0), ("p7", 1, "C", 0.0), ("p7", 1, "D", 7.0),
    ])
    copies = Counter(r.protein_id for r in proteins.collect())
    keyed = with_protein_ord(scores, proteins)
    for n in (1, 2, 3, 5, 8, 40):
        expected = Counter()
        for group, order in (("low_score", order_low()), ("high_score", order_high())):
            for rank, r in enumerate(keyed.orderBy(*order).limit(n).collect(), 1):
                expected[group, rank, r.protein_id, r.mutation, str(r.saprot_score)] += copies[r.protein_id]
        found = select_extremes(scores, proteins, n).collect()
        assert Counter((r.selection_group, r.selection_rank, r.protein_id, r.mutation, str(r.saprot_score)) for r in found) == expected


def test_no_scores_give_no_selection(spark):
    proteins = spark.createDataFrame([("p1", 1, "AA")], PROTEINS)
    assert select_extremes(scores_of(spark, []), proteins, 3).collect() == []
    assert select_extremes(scores_of(spark, [("unknown", 1, "C", 1.0)]), proteins, 3).collect() == []


def test_only_scores_of_extreme_proteins_are_put_in_order(spark):
    proteins = materialize(spark.createDataFrame([(f"p{i}", i, "AA") for i in range(50)], PROTEINS), "test-proteins")
    scores = materialize(scores_of(spark, [(f"p{i}", 1, m, float(i)) for i in range(50) for m in "CDE"]), "test-scores")
    selected = select_extremes(scores, proteins, 2)
    assert {(r.protein_id, r.mutation) for r in selected.collect()} == {("p0", "A1C"), ("p0", "A1D"), ("p49", "A1D"), ("p49", "A1E")}
    assert not set(selected.inputFiles()) & set(scores.inputFiles())
    ordered = [f for f in selected.inputFiles() if "extreme-proteins" in f]
    assert {r.protein_id for r in spark.read.parquet(*ordered).collect()} == {"p0", "p1", "p48", "p49"}
