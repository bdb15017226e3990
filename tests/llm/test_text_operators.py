"""The text operators on small rows against plain versions of what they compute.

All texts, credentials and insults here are made up for the tests.
"""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mutscape.llm import decontaminate, jaccard, language, main_text, neighbours, pieces, quality, secrets, token_counts, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, id string, score double"


def texts(spark, *rows):
    """Texts with null and clashing extra columns; the last three rows are odd ones."""
    rows = [*enumerate(rows), (900, None), (901, ""), (None, "an unnamed text")]
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows], SCHEMA)


def words(n, seed, alphabet="abcdefgh"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(alphabet, k=pick.randint(2, 7))) for _ in range(n))


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<title>T</title><nav><a href=1>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A &amp;
    B</h1><p>One <b>bo</b>ld<p>Two.<script>var a="</p>";</script><div class=ad>Buy!</div></article>
    <section id="comments"><p>I liked every word of this long article.</p></section><footer>&copy; me</footer>"""
    assert main_text.Page(page).main_text() == "A & B One bold Two."
    assert main_text.Page("<p>Just a line.").main_text() == "Just a line."


def test_source_side_is_a_minimum_cut():
    pick = random.Random(1)
    for _ in range(300):
        n = pick.randint(2, 6)
        gains = [pick.randint(-9, 9) for _ in range(n)]
        edges = [(*pick.sample(range(n), 2), pick.randint(0, 6)) for _ in range(pick.randint(0, 9))]

        def cost(side):
            ends = sum(abs(g) for g, s in zip(gains, side) if (g > 0) != bool(s) and g)
            return ends + sum(w for a, b, w in edges if side[a] != side[b])

        assert cost(main_text.source_side(gains, edges)) == min(map(cost, itertools.product((0, 1), repeat=n)))


def test_pages_come_back_once_each(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x y"), (1, "u", "<p>x y"), (2, None, None), (None, "v", "")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()) == [("", 0), ("", 0), ("x y", 3), ("x y", 3)]


def test_counts_after_edits_equal_counts_of_the_edited_text(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT", 5)
    count = lambda text: len(re.findall(r"'s| ?[a-z]+| ?\d+| ?[^\sa-z\d]+|\s+(?!\S)|\s+", text))
    pick, letters = random.Random(3), ["a", "the ", " ", "  ", "\n", "'s", "1", "!", " x"]
    for _ in range(500):
        text = "".join(pick.choices(letters, k=pick.randint(0, 40)))
        tree = token_counts.TokenTree(text, count)
        for _ in range(4):
            start = pick.randint(0, len(text))
            end, new = pick.randint(start, len(text)), "".join(pick.choices(letters, k=3))
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert (tree.text(), tree.n_tokens) == (text, count(text))


def test_tokens_of_odd_rows(spark):
    found = token_counts.count_tokens(texts(spark, "password=hunter22 is out", "plain"), RANKS, secrets.redactions).collect()
    counts = {r.doc_id: (r.n_tokens, r.n_tokens_edited) for r in found}
    assert counts[900] == counts[901] == (0, 0) and counts[1][0] == counts[1][1] > 0
    assert counts[0][0] != counts[0][1] and len(found) == 5


def test_pieces_equal_the_model_s_own_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    rows = [words(300, 1), "Émile  said:\n\n“naïve”  ", "日本語 and 😀", "a" * 5000]
    own = SentencePieceProcessor(model_file=PIECES)
    found = {r.doc_id: r for r in pieces.encode_texts(texts(spark, *rows), PIECES).collect()}
    for i, text in enumerate(rows):
        assert list(found[i].pieces) == own.encode(text) and found[i].exact
    assert found[900].n_pieces == found[901].n_pieces == 0


def test_secrets_are_found_as_by_the_expressions_alone(spark):
    rows = ['api_key = "abcDEF123456" and AKIA' + "A1B2" * 5, "0123456789abcdef" * 2, "token: x", words(200, 2)]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(texts(spark, *rows), rules=secrets.BASE_RULES).collect()}
    for i, text in enumerate(rows):
        plain = [(m.start(), n, m.end()) for n, r in enumerate(secrets.BASE_RULES) for m in re.finditer(r.pattern, text, r.flags) if m.end(r.group) - m.start(r.group) >= r.least]
        assert [(s.start, s.end) for s in found[i]] == [(a, b) for a, _, b in sorted(plain)]
    assert not found[900] and not found[901]
    assert "abcDEF" not in secrets.redact_secrets(texts(spark, *rows)).where("doc_id = 0").first().text


def test_similar_texts_are_linked_as_by_comparing_all_pairs(spark):
    base = words(120, 4).split()
    rows = [" ".join(base), " ".join(base), " ".join([*base[:-1], "other"]).upper(), " ".join(base[:60]), "one two", "two one", "one  two", words(50, 5)]
    found = {r.doc_id: r for r in jaccard.similar_texts(texts(spark, *rows)).collect()}

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))}

    sets = [shingles(t) for t in rows]
    for i, own in enumerate(sets):
        linked = [j for j, s in enumerate(sets) if 100 * len(own & s) >= 90 * len(own | s)]
        assert (found[i].n_shingles, found[i].component_id) == (len(own), min(linked))
    assert (found[900].n_shingles, found[900].component_id) == (0, 900)


def test_leaks_are_found_as_by_comparing_all_windows(spark):
    item, short = words(30, 6), "only three words"
    rows = [f"{words(20, 7)} {item} {words(5, 8)}", " ".join(item.split()[5:15]).upper(), " ".join(item.split()[5:14]), f"x {short}!", words(40, 9)]
    items = spark.createDataFrame([("a", item), ("b", short), ("c", None), ("d", "")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, list(r["items"])) for r in decontaminate.find_leaks(texts(spark, *rows), items).collect()}
    assert [found[i] for i in range(5)] == [(30, ["a"]), (10, ["a"]), (0, []), (3, ["b"]), (0, [])]
    assert found[900] == found[901] == (0, [])


def test_nearest_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = pick.standard_normal((300, 8))
    vectors[40:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (1000, [0.0] * 8), (1100, [None] * 8), (1200, [float("nan")] * 8), (None, [1.0] * 8)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, certainty=1.0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in (0, 100, 200):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        assert got.pop(query) == [i for i in np.lexsort((np.arange(300), far)).tolist() if i != query][:10]
    assert not got


def test_models_learn_and_give_odd_rows_a_result(spark):
    rows = [words(60, i, "abcde" if i % 2 else "vwxyz") + (" you rotten scoundrel" if i % 4 == 0 else "") for i in range(60)]
    docs = texts(spark, *rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("zz"))
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.learn_profiles(docs)).collect()}
    assert found[1] == "aa" and found[2] == "zz" and found[900] == found[901] == "und"
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert scores[4] > 0.5 > scores[1] and scores[900] == scores[901] < 0.5
    assert len(quality.score_quality(docs, quality.learn_quality(docs)).where("score between 0 and 1").collect()) == 63


@pytest.mark.parametrize("run", [
    lambda d: jaccard.similar_texts(d),
    lambda d: quality.score_quality(d, quality.learn_quality(d)),
    lambda d: secrets.find_secrets(d),
    lambda d: neighbours.nearest_vectors(d.select(F.col("doc_id").alias("vec_id"), F.array("score").alias("embedding")), F.lit(True)),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(texts(spark).limit(0)).count() == 0
