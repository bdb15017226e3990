"""Sharding, the audit of filter orders and the prefix tree against plain versions on small rows.

All texts, labels and conversations here are made up for the tests.
"""

import hashlib
import itertools
import random
import zlib
from collections import defaultdict

import pytest

from mutscape.llm import filter_audit, prefix_trie, shards

DOCS = "doc_id long, text string, lang string, shard string, n long"


def test_place_by_size_takes_the_least_loaded_shard():
    assert shards.place_by_size([1, 5, 3, 3, 2], 2) == [1, 0, 1, 1, 0]
    assert shards.place_by_size([], 3) == []


def test_shards_keep_copies_together_and_loads_even(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randrange(1, 400) + str(i) for i in range(600)] + ["copy" * 30] * 40 + [None, "", None]
    rows = [(i if i % 50 else None, t, "x", "y", i) for i, t in enumerate(texts)] + [(3, texts[3], "x", "y", 3)]
    got = shards.shard_texts(spark.createDataFrame(rows, DOCS), 4).collect()
    assert len(got) == len(rows)
    text_of = {i: t for i, t, *_ in rows if i is not None}
    places, loads, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            data = (text_of[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
            places[data].add(r.shard)
    assert all(len(p) == 1 for p in places.values())
    assert max(loads.values()) - min(loads.values()) <= 800
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2, 3}


def test_one_group_larger_than_a_shard_and_no_rows(spark):
    one = spark.createDataFrame([(i, "same", "x", "y", 0) for i in range(50)] + [(99, "other", "x", "y", 0)], DOCS)
    got = {r.doc_id: r.shard for r in shards.shard_texts(one, 3).collect()}
    assert len({got[i] for i in range(50)}) == 1 and got[99] != got[0]
    assert shards.shard_texts(one.limit(0), 3).collect() == []


def audit_rows():
    rng = random.Random(2)
    long = " ".join(f"word{i}" for i in range(220))
    texts = [long, long + " A$", long.upper(), "short", "same " * 250, "same " * 250 + "#", None, "", " \t\n", "LOUD & short", "word\x85glued"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x", i) for i in range(300)]
    docs += [(7, docs[7][1], "fr", "x", 0), (None, long, "en", "x", 0), (None, "short", "de", "x", 0)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)] + [(0, 1, 1), (None, 1, 1)]
    return docs, labels


def plain_audit(docs, labels):
    smallest = {}
    for i, text, *_ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    judged = []
    for i, text, lang, *_ in docs:
        text = text or ""
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        fails |= {"E"} if i is not None and smallest[text] < i else set()
        judged.append((lang or "", fails, i is not None and i in good, i is not None and i in toxic))
    rows = {}
    for part in {j[0] for j in judged}:
        for order in itertools.permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                gone = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                all_failing = [j for j in judged if j[0] == part and name in j[1]]
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(all_failing) - len(gone), sum(j[1] == {name} for j in all_failing),
                    sum(j[2] for j in gone), sum(j[3] for j in gone),
                ]
    totals = defaultdict(int)
    for (part, order, step), row in rows.items():
        totals[part, order[step - 1]] += row[1]
    return {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_filter_audit_equals_running_the_filters_in_every_order(spark):
    docs, labels = audit_rows()
    cells = filter_audit.count_failures(
        spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(cells, "ABCDE").collect()}
    assert got == plain_audit(docs, labels)


def test_filter_audit_without_rows_and_with_wrong_names(spark):
    cells = spark.createDataFrame([], "part string, mask int, n long, good long, toxic long")
    assert filter_audit.audit_filters(cells, "AB").collect() == []
    for names in ("", "AA", "ABCDEFG"):
        with pytest.raises(ValueError):
            filter_audit.audit_filters(cells, names)


TURNS = "conv_id long, turn long, role string, text string, depth int, skeleton string"


def plain_trie(paths):
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    rows = set()
    for node, convs in members.items():
        subtree = below(node)
        ends = ",".join(str(c) for c in sorted(c for c in convs if paths[c] == node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in subtree)
        rows.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("turns_compared", [1, 256])
def test_prefix_trie_equals_plain_tree(spark, monkeypatch, turns_compared):
    monkeypatch.setattr(prefix_trie, "SAMPLE_TURNS", turns_compared)
    monkeypatch.setattr(prefix_trie, "IDS", 7)
    monkeypatch.setattr(prefix_trie, "ROWS", 50)
    rng = random.Random(3)
    paths = {}
    for conv in range(-5, 400):
        length = rng.choice([0, 1, 2, 3, 3, 6])
        paths[conv] = tuple((rng.choice(["user", ""]), rng.choice(["é", "b", ""])) for _ in range(length))
    for conv in range(1000, 1200):  # many copies of one conversation, and one very long one
        paths[conv] = (("user", "hello"), ("assistant", "hi"))
    paths[2000] = tuple(("user", str(i)) for i in range(700))
    rows = [(c, i or None, role or None, text or None, 1, "x") for c, path in paths.items() for i, (role, text) in enumerate(path)]
    rows.append((None, 1, "user", "lost", 1, "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(paths)


def test_prefix_trie_of_nothing_and_of_repeated_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).collect() == []
    twice = spark.createDataFrame([(1, 0, "user", "a", 1, "x")] * 2, TURNS)
    assert set(map(tuple, prefix_trie.prefix_trie(twice).collect())) == plain_trie({1: (("user", "a"), ("user", "a"))})
