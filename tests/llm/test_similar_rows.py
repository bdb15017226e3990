"""One row of each group of similar texts stays, whatever the ids are.

All texts here are made up for the tests.
"""

import random

import corpus_pipeline
from mutscape import session
from mutscape.llm import jaccard


def test_one_row_of_each_component_stays(spark):
    base = " ".join(f"w{i}" for i in range(100))
    near, other = f"{base} end", " ".join(f"v{i}" for i in range(50))
    rows = [(2, base), (2, base), (3, near), (3, other), (None, base), (None, near), (1, near), (None, "alone here"), (None, "alone here")]
    rows += [(7, None), (7, None), (8, None), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = jaccard.keep_one_of_similar(df)
    assert kept.columns == df.columns
    expected = [(1, near), (3, other), (None, "alone here"), (7, None), (8, None), (None, "")]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, expected))


def test_groups_of_near_copies_are_linked_as_by_comparing_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):  # from nearly equal to just beyond the threshold
        words = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 1, 2, 2, 3, 4, 5])):
            words[at] = f"x{rng.randrange(40)}"
        texts.append(words)
    sets = [{tuple(words[i : i + 3]) for i in range(118)} for words in texts]
    component = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.similar_texts(df).collect()}
    assert len(set(component)) > 5
    assert found == dict(enumerate(component))


def test_texts_stay_in_place_when_few_are_left_out(spark, capsys):
    docs = spark.range(3_000_000).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    kept = corpus_pipeline._without(docs, lambda keyed: keyed.where("doc_id < 3"))
    capsys.readouterr()
    kept.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert kept.count() == 2_999_997


def test_prefixes_are_deleted_once_used(spark):
    before = set(session._stored)
    found = jaccard.similar_texts(spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, None)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 3)]
    left = {name.rsplit("-", 1)[0] for name in set(session._stored) - before}
    assert left and not left & {"prefixes", "postings", "wanted"}
