"""Leaked passages against a plain search, short near matches, and vectors of several lengths.

All texts and vectors here are made up for the tests.
"""

import math
import random
import re

from pyspark.sql import functions as F

from mutscape.llm import decontaminate, neighbours


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", low) if w]


def plain_leaks(text, items):
    own, places, found = words(text), set(), set()
    for item, body in items:
        theirs = words(body)
        size = min(10, len(theirs))
        for start in range(len(theirs) - size + 1 if theirs else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == theirs[start : start + size]:
                    places |= set(range(at, at + size))
                    found.add(str(item))
    return len(own), len(places), sorted(found)


def test_leaks_equal_a_plain_search(spark):
    rng = random.Random(7)
    common = [f"w{i}" for i in range(25)]
    text = lambda n: " ".join(rng.choices(common, k=n))
    items = [(i, text(rng.choice([1, 2, 5, 10, 11, 30]))) for i in range(40)] + [(90, None), (91, "?!"), (92, "é É\x85x"), (93, text(30))]
    docs = [f"{text(rng.randrange(60))}, {rng.choice(items)[1]} {text(9)}" for _ in range(150)]
    docs += [None, "", "...", "é É\x85x"]
    rows = list(enumerate(docs))
    got = decontaminate.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()}
    assert found == {i: plain_leaks(text, items) for i, text in rows}


def test_short_items_have_near_matches(spark):
    docs = [(1, "the quick brown fox never jumps over that lazy dog today"), (2, "the over today that"), (3, "nothing of it")]
    items = [(1, "the quick brown fox jumps over the lazy dog")]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.near_items) for r in got.collect()} == {1: (0, 1), 2: (0, 0), 3: (0, 0)}


def test_each_length_of_vectors_is_searched(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4 if i % 5 else 3)]) for i in range(300)] + [(1000, [1.0, 2.0])]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, certainty=1.0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = {}
    for i, v in rows:
        near = sorted((math.dist(v, w), j) for j, w in rows if j != i and len(w) == len(v))
        if i % 50 == 0 and near:
            expected[i] = [j for _, j in near[:10]]
    assert found == expected
