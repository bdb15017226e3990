"""Learn which texts are of good quality from rules of thumb, without any labels.

Several simple labellers each vote for or against a text, or abstain. Expectation maximisation
over how often every pattern of votes occurs in the whole corpus estimates how reliable each
labeller is, and with that the probability that a text with a given pattern is good. These
probabilities then train a linear scorer on hashed words, which also judges texts on which
the labellers have little to say.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.llm.common import hash_share, scan_texts

#: Texts that the scorer is trained on, on average; all, if there are fewer.
TRAINING_TEXTS = 5000
#: Hashed features of the scorer.
BUCKETS = 1 << 14
#: The labellers, in the order of their votes.
LABELLERS = ("length", "letters", "word_length", "repeated_words", "repeated_lines", "sentences", "capitals", "symbols", "plain_words", "stutter")
WORD = re.compile(r"[^\W\d_]+")
PLAIN_WORD = re.compile(r"(?<!\S)[(\"'„“«]*[^\W\d_]+(?:[-'’][^\W\d_]+)*[.,;:?)\"'”»]*(?!\S)")


class QualityModel(NamedTuple):
    """What ``score_quality`` needs, and the labellers' estimated accuracies."""

    weights: np.ndarray
    accuracy: dict[str, float]


def _between(value: float, bad_below: float, good_from: float) -> str:
    return "-" if value < bad_below else "+" if value >= good_from else "0"


def votes(text: str | None) -> str:
    """One character per labeller: + for a good text, - for a bad one, 0 for no opinion."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    if not words:
        return "-" + "0" * (len(LABELLERS) - 1)
    n, size = len(words), sum(map(len, words))
    letters = sum(map(len, WORD.findall(text)))
    capitals = sum(map(str.isupper, text))
    ended = sum(line.rstrip()[-1] in ".!?\"”»…" for line in lines)
    symbols = sum(map(text.count, "#{}[]<>|\\=*_~^$@%"))
    return "".join(
        [
            _between(n, 5, 20),
            _between(letters / size, 0.8, 0.93),
            "-" if not 2.5 <= size / n <= 12 else "+" if 3.5 <= size / n <= 9 else "0",
            "0" if n < 20 else _between(len(set(words)) / n**0.9, 0.35, 0.6),
            "0" if len(lines) < 3 else _between(len(set(lines)) / len(lines), 0.7, 0.95),
            _between(ended / len(lines), 0.3, 0.8),
            _between(-capitals / (letters + 1), -0.3, -0.1),
            _between(-symbols / size, -0.03, -0.002),
            _between(len(PLAIN_WORD.findall(text)) / n, 0.7, 0.9),
            _between(-sum(map(str.__eq__, words, words[1:])) / n, -0.1, -0.02),
        ]
    )


def estimate_labellers(patterns: list[str], counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation: each pattern's probability of a good text, and the accuracies.

    Given a text's true quality, the labellers are taken as independent, and none votes
    against good texts more often than against bad ones. At the start, texts are the better
    the fewer vote against them.
    """
    seen = np.array([["-0+".index(c) for c in p] for p in patterns]).reshape(-1, len(LABELLERS))
    one_hot = np.eye(3)[seen]
    good = np.exp(-1.5 * (seen == 0).sum(1)) * 0.98 + 0.01
    for _ in range(rounds):
        totals = [np.einsum("p,plv->lv", counts * share, one_hot) + 1 for share in (good, 1 - good)]
        for_good, for_bad = (np.log(t / t.sum(1, keepdims=True)) for t in totals)
        evidence = (for_good - for_bad) * [1, 0, 1]
        evidence[:, 0] = np.minimum(evidence[:, 0], 0)
        evidence[:, 2] = np.maximum(evidence[:, 2], 0)
        odds = np.einsum("plv,lv->p", one_hot, evidence) + np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    right = (counts * good) @ (seen == 2) + (counts * (1 - good)) @ (seen == 0)
    return good, right / np.maximum(1, counts @ (seen != 1))


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word features of a whole text, and their values; the vector has length 1."""
    found = votes(text)
    words = [w[:5] for w in WORD.findall((text or "").lower())]
    terms = [f"{name}{v}" for name, v in zip(LABELLERS, found)] * 3
    at = np.fromiter((zlib.crc32(t.encode()) % (BUCKETS - 1) + 1 for t in set(words)), np.int64)
    fixed = np.fromiter((zlib.crc32(t.encode()) % (BUCKETS - 1) + 1 for t in terms), np.int64)
    value = np.full(len(at), 1 / np.sqrt(max(1, len(at))))
    return np.r_[0, at, fixed], np.r_[1.0, value, np.full(len(fixed), 0.2)]


def _train(rows: list[tuple[np.ndarray, np.ndarray]], goal: np.ndarray, passes: int = 8) -> np.ndarray:
    """Logistic regression on soft labels by stochastic gradient steps of adaptive size."""
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            slope = (1 / (1 + np.exp(-np.clip(weights[at] @ value, -30, 30))) - goal[i]) * value
            np.add.at(squares, at, slope * slope)
            np.add.at(weights, at, -0.2 * slope / np.sqrt(squares[at]))
    return weights


def learn_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Estimate the labellers on all texts and train the scorer on about ``training_texts``.

    The texts to train on are picked by a hash of their ids; those with a null id are only
    counted. Without texts, the model gives every text 0.5.
    """
    voted = scan_texts(df, {"id": id_col, "text": text_col}, "votes string", lambda: lambda texts: {"votes": list(map(votes, texts))})
    found = voted.groupBy("votes").agg(F.count("*").alias("n"), F.count("id").alias("known")).toPandas().sort_values("votes")
    if found.empty:
        return QualityModel(np.zeros(BUCKETS), {})
    good, accuracy = estimate_labellers(list(found["votes"]), found["n"].to_numpy(float))
    posterior = dict(zip(found["votes"], good))

    def read(frames):
        for frame in frames:
            rows = [(posterior[votes(t)], *_features(t)) for t in frame["text"]]
            yield pd.DataFrame({"good": [r[0] for r in rows], "at": [r[1] for r in rows], "value": [r[2] for r in rows]})

    share = min(1.0, training_texts / max(1, int(found["known"].sum())))
    picked = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(hash_share(F.col("id"), share, "quality"))
    rows = picked.where("id is not null").select("text").mapInPandas(read, "good double, at array<int>, value array<float>")
    rows = rows.toPandas().sort_values("good", kind="stable")
    weights = _train([tuple(map(np.asarray, row)) for row in zip(rows["at"], rows["value"])], rows["good"].to_numpy())
    return QualityModel(weights, dict(zip(LABELLERS, accuracy.tolist())))


def score_quality(df: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``score``, from 0 to 1, higher for better texts.

    A null or empty text is scored by its labellers' votes alone. Repeated rows each come back.
    """
    weights = model.weights

    def score(texts):
        sums = [weights[at] @ value for at, value in map(_features, texts)]
        return {"score": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))}

    return scan_texts(df, {"id": id_col, "text": text_col}, "score double", lambda: score).withColumnRenamed("id", id_col)
