"""Copies of one text don't decide which terms a lexicon holds.

All texts here are made up for the tests.
"""

import random

from mutscape.llm import toxicity


def test_copies_of_a_text_leave_the_terms_of_others(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choices("bcdfghklmnprstvw", k=9))
    plain = [word() for _ in range(400)]
    filler = lambda: " ".join(pick.choices(plain, k=20))
    copied = " ".join(word() for _ in range(400))
    insults = ["scoundrel", "nitwit", "blockhead"]
    rows = [(f"{filler()} {insults[i % 3]}", 1) for i in range(30)] + [(filler(), 0) for _ in range(100)] + [(copied, 1)] * 600
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    found = {*model.lexicon.words, *model.lexicon.stems}
    assert all(any(insult.startswith(term) for term in found) for insult in insults)
    assert not found & set(copied.split())


def test_a_lexicon_holds_every_telling_term(spark):
    pick = random.Random(2)
    terms = ["".join(pick.choices("bcdfghklmnprstvw", k=9)) for _ in range(300)]
    rows = [(f"{term} {i}", 1) for term in terms for i in range(5)] + [(f"good day {i}", 0) for i in range(50)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    assert set(terms) == set(toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic")).lexicon.words)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    words, innocent, unproven, stems = ("dumb", "dumbass", "idiot", "abaab"), ("idio",), ("ababab",), ("zzaz",)
    matcher = toxicity.Matcher(toxicity.Automaton(toxicity.Lexicon(words + unproven, stems, innocent, unproven)))

    def plain(word):
        if any(word.startswith(s) for s in stems):
            return toxicity.STEM
        if word in words + unproven:
            return toxicity.EXACT if word in words else toxicity.UNPROVEN
        near = any(edits(word, w) == 1 for w in words if len(w) >= toxicity.FUZZY_LETTERS)
        return toxicity.MISSPELLED if near and word not in innocent else toxicity.NOTHING

    pick = random.Random(3)
    tried = {"dump", "numb", "dumbas", "dumbasss", "umbass", "idot", "idio", "dumb", "zzazb", *words, *unproven}
    for word in words:
        for i in range(len(word) + 1):
            tried |= {word[:i] + c + word[i + k :] for c in ("", "a", "x") for k in (0, 1, 2)}
    tried |= {"".join(pick.choices("abz", k=pick.randrange(1, 8))) for _ in range(2000)}
    for word in tried - {""}:
        found = matcher.terms([word])[0]
        assert (found[0][2] if found else toxicity.NOTHING) == plain(word), word


def test_rare_words_met_by_chance_weigh_little(spark):
    pick = random.Random(4)
    rare = ["".join(pick.choices("bcdfghklmnprstvw", k=9)) for _ in range(3000)]
    text = lambda: " ".join(pick.choices(rare, k=12))
    rows = [(text() + (" blockhead" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 1000"), docs.select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.where("doc_id >= 1000"), model).collect()}
    right = [(found[i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(rows) if i >= 1000]
    assert sum(right) >= 0.99 * len(right) and "blockhead" not in model.lexicon.unproven
