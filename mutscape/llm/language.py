"""Identify a text's language by rank-order profiles of its most frequent letter n-grams.

A profile lists the most frequent n-grams of one to three letters, most frequent first. A
text gets the language whose profile puts the text's own frequent n-grams in the most
similar order: the out-of-place distance sums how far each n-gram's rank is from its rank in
the profile, and n-grams missing there count as one past its end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mutscape.llm.common import hash_share, scan_texts

#: N-grams in a profile, of a language or of a text.
PROFILE_SIZE = 400
#: Labelled texts that a language's profile is learnt from, on average; all, if there are fewer.
TEXTS_PER_LANGUAGE = 2000
#: The answer for a text without letters.
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For each code point, 1 for a non-letter and its own number plus 2 for a letter."""
    points = np.arange(0x110000, dtype=np.int64) + 2
    return np.where(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000), points, 1)


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of 1 to 3 characters, words padded with one space."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    c = letters[raw]
    c = c[np.r_[True, (c[1:] != 1) | (c[:-1] != 1)]]
    if len(c) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    two = (c[:-1] << 21) | c[1:]
    three = ((two[:-1] << 21) | c[2:])[c[1:-1] != 1]
    return np.unique(np.concatenate([c[c != 1], two, three]), return_counts=True)


def top_ranks(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties to the smaller code."""
    if len(codes) > 4 * size:
        least = np.partition(counts, -size)[-size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:size]


def learn_profiles(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    size: int = PROFILE_SIZE,
) -> dict[str, list[int]]:
    """Learn a profile for each language of the labelled rows; rows with a null are left out.

    Each language's profile comes from about ``texts_per_language`` of its rows, picked by a
    hash of their ids; the counting itself is distributed.
    """
    known = df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = known.where(hash_share(F.col("id"), share[F.col("lang")], "language"))

    def count(groups):
        letters, total = letter_table(), {}
        for frame in groups:
            for lang, text in zip(frame["lang"], frame["text"]):
                codes, counts = ngram_counts(text, letters)
                seen = total.setdefault(lang, {})
                for code, n in zip(codes.tolist(), counts.tolist()):
                    seen[code] = seen.get(code, 0) + n
        for lang, seen in total.items():
            yield pd.DataFrame({"lang": lang, "code": list(seen), "n": list(seen.values())})

    counted = chosen.select("lang", "text").mapInPandas(count, "lang string, code long, n long")
    sums = counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    profiles: dict[str, list[int]] = {}
    for r in sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["code"])
    return profiles


def identify_language(
    df: DataFrame,
    profiles: dict[str, list[int]],
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = PROFILE_SIZE,
) -> DataFrame:
    """One row per input row: its id, ``lang_pred`` and ``score``.

    ``score`` is the best language's share of all languages' similarities, from 0 to 1. Equal
    distances go to the first language in alphabetical order. A null text, one without
    letters, or any text when no profile is known gives ``und`` and 0.
    """
    names = sorted(profiles)

    def scorer():
        letters = letter_table()
        known = np.unique(np.concatenate([np.asarray(profiles[n], np.int64) for n in names] or [np.zeros(0, np.int64)]))
        ranks = np.full((len(names), len(known) + 1), -1, np.int64)
        for i, name in enumerate(names):
            ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

        def one(text):
            own = top_ranks(*ngram_counts(text or "", letters), size)
            if not len(own) or not names:
                return UNKNOWN, 0.0
            at = np.searchsorted(known, own)
            at[at < len(known)] = np.where(known[at[at < len(known)]] == own[at < len(known)], at[at < len(known)], len(known))
            there = ranks[:, at]
            apart = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
            alike = 1 - apart / (size * len(own))
            best = int(apart.argmin())
            return names[best], float(alike[best] / alike.sum()) if alike.sum() > 0 else 0.0

        def score(texts):
            found = [one(t) for t in texts]
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return score

    out = scan_texts(df, {"id": id_col, "text": text_col}, "lang_pred string, score double", scorer)
    return out.withColumnRenamed("id", id_col)
