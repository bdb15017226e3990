"""Find passages of test items in training texts with a distributed positional index.

The index lists where in which text a term stands. Of every window of test words only its
two rarest terms are looked up. A posting minus the term's place in the item gives the place
where the item would begin; where the lists of both terms agree on that place, the whole
window is compared. The same postings show near matches, in which an item's rare terms stand
close to their places but the wording differs.

Everything runs as DataFrame operations inside Spark's engine.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutscape.session import materialize

#: What separates words: every ASCII character that is neither a letter nor a digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Consecutive words of an item that count as a leaked passage.
WINDOW = 10
#: Words by which the parts of a near match may be shifted against each other.
SLACK = 3
#: Least share of an item's rare terms in a near match, and how many of them are looked up at least.
NEAR_SHARE, NEAR_TERMS = 0.6, 4


def text_words(text: Column) -> Column:
    """The words of a text, A to Z in lower case; none for a null text."""
    low = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(low, SEPARATORS), ""), F.array().cast("array<string>"))


def find_leaks(
    df: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per text: its id, ``n_words``, ``n_hit``, ``items``, and ``near_items``.

    A window is ``window`` consecutive words of an item; an item of fewer words is one
    window. ``n_hit`` counts the text's words inside any occurrence of a window, ``items``
    lists the ids, as sorted strings, of items with such an occurrence, and ``near_items``
    counts further items of which only a near match was found. Null texts and texts or items
    without words match nothing. Ids may be null or repeated, also with different texts.
    """
    # Rows are known by id and text together: never null, and copies under other ids stay apart.
    docs = df.select(F.col(id_col).alias("given"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("id"))
    passages = _passages(items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")), window)
    rare = materialize(_rare_terms(docs, passages, window), "rare-terms")

    postings = docs.select("id", F.posexplode(text_words(F.col("text"))).alias("at", "term"))
    hits = postings.join(rare, "term").select("id", "passage", (F.col("at") - F.col("place")).alias("begin"), "place", "n_rare", "exact")
    hits = materialize(hits, "hits")

    exact = _exact(docs, hits, passages, window)
    exact = materialize(exact, "passages-found")
    words = exact.select("id", F.explode("places").alias("place")).distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    named = exact.select("id", F.explode("items").alias("item")).distinct()
    named = named.groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    near = _near(hits).join(exact.select("id", "passage"), ["id", "passage"], "left_anti")
    near = near.groupBy("id").agg(F.count("*").alias("near_items"))

    found = words.join(named, "id", "left").join(near, "id", "full")
    return (
        docs.select("given", "id", F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "id", "left")
        .select(
            F.col("given").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("near_items", F.lit(0)).cast("long").alias("near_items"),
        )
    )


def _passages(items: DataFrame, window: int) -> DataFrame:
    """Each distinct sequence of item words once, with the ids of its items."""
    words = items.select(F.col("item").cast("string").alias("item"), text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    once = words.groupBy("words").agg(F.collect_set("item").alias("items"))
    length = F.least(F.lit(window), F.size("words")).alias("length")
    return materialize(once.select(F.sha2(F.array_join("words", " "), 256).alias("passage"), "words", "items", length), "passages")


def _rare_terms(docs: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """The places of the terms to look up for each passage.

    These are the two rarest terms of every window that the texts could hold. Where they are few, the
    next rarest terms of the passage join them, so that short passages have near matches too; those
    serve near matches only and aren't ``exact``.
    """
    counts = docs.select(F.explode(text_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    places = passages.select("passage", "length", F.size("words").alias("size"), F.posexplode("words").alias("place", "term"))
    counted = places.join(counts.join(places.select("term").distinct(), "term", "left_semi"), "term", "left")
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("length") + 1), F.least("place", F.col("size") - F.col("length")))
    # Equally rare terms: those whose places are the same multiple apart, so that windows share them.
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), (F.col("place") % F.col("length")).alias("turn"), "place", "term")
    inside = counted.select("passage", F.explode(starts).alias("start"), rank.alias("t"))
    two = inside.groupBy("passage", "start").agg(F.slice(F.sort_array(F.collect_list("t")), 1, 2).alias("two"))
    chosen = two.where(F.col("two")[0]["n"] > 0).select("passage", F.explode("two").alias("t")).select("passage", "t.term", "t.place").distinct()
    enough = chosen.groupBy("passage").agg(F.count("*").alias("k")).where(F.col("k") >= NEAR_TERMS)
    known = counted.where("n > 0").join(enough, "passage", "left_anti").groupBy("passage").agg(
        F.slice(F.sort_array(F.collect_list(rank)), 1, NEAR_TERMS).alias("rarest")
    )
    further = known.select("passage", F.explode("rarest").alias("t")).select("passage", "t.term", "t.place", F.lit(False))
    every = chosen.withColumn("exact", F.lit(True)).union(further).groupBy("passage", "term", "place").agg(F.max("exact").alias("exact"))
    sizes = every.groupBy("passage").agg(F.count("*").alias("n_rare"))
    return every.join(sizes, "passage").select("term", "passage", "place", "n_rare", "exact")


def _exact(docs: DataFrame, hits: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Per text and passage with an occurring window: the text's places that are covered."""
    agreed = hits.where("exact").groupBy("id", "passage", "begin").agg(F.count("*").alias("k"))
    agreed = agreed.join(passages, "passage").where((F.col("k") > 1) | (F.col("length") == 1)).drop("k")
    joined = docs.join(agreed, "id").withColumn("size", F.size("words"))
    whole = F.repeat(F.lit("1"), F.col("length"))
    same = _with_value(
        text_words(F.col("text")),
        lambda own: F.transform("words", lambda w, i: F.when(F.get(own, F.col("begin") + i) == w, "1").otherwise("0")),
    )
    starts = _with_value(
        F.array_join(same, ""),
        lambda marks: F.filter(
            F.sequence(F.lit(0), F.col("size") - F.col("length")), lambda s: F.substring(marks, s + 1, F.col("length")) == whole
        ),
    )
    covered = F.transform("starts", lambda s: F.sequence(F.col("begin") + s, F.col("begin") + s + F.col("length") - 1))
    found = joined.withColumn("starts", starts).where(F.size("starts") > 0)
    return found.select("id", "passage", "items", F.array_distinct(F.flatten(covered)).alias("places"))


def _with_value(value: Column, body) -> Column:
    """``body`` of a value that is computed once a row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _near(hits: DataFrame) -> DataFrame:
    """Texts and passages whose rare terms mostly stand near their places."""
    step = 2 * SLACK
    area = F.floor(F.col("begin") / step)
    shifted = F.floor((F.col("begin") + SLACK) / step)
    spread = hits.select("id", "passage", "place", "n_rare", F.explode(F.array(F.struct(F.lit(0), area), F.struct(F.lit(1), shifted))).alias("area"))
    met = spread.distinct().groupBy("id", "passage", "area", "n_rare").agg(F.count("*").alias("k"))
    return met.where((F.col("k") > 1) & (F.col("k") >= NEAR_SHARE * F.col("n_rare"))).select("id", "passage").distinct()
