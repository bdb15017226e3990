"""Score texts for toxicity by a learnt lexicon that also catches misspelled terms.

The lexicon holds whole words and word beginnings that labelled toxic texts use and others
don't. Its trie is intersected with the Levenshtein automaton of distance 1, which gives one
deterministic automaton; every word of a text runs through it. A term found inside quotation
marks counts apart from one said outright, so that reporting an insult weighs less than
using it. A small logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutscape.llm.common import hash_share, scan_texts
from mutscape.session import materialize

#: Labelled texts of each class that a model is learnt from, on average; all, if there are fewer.
TEXTS_PER_CLASS = 4000
#: Texts that must use a term for it to become an entry.
LEAST_TEXTS = 5
#: Lengths of the word beginnings that can become an entry.
STEM_LENGTHS = range(4, 9)
#: A word must have so many letters to be recognised when misspelled.
FUZZY_LETTERS = 5
#: Characters around a term that are searched for quotation marks.
CONTEXT = 80
#: Characters on either side of a term that tell one use of it from a copy.
SURROUNDINGS = 24
#: Least share of toxic texts among those that use an entry.
LEAST_PRECISION = 0.75
#: Share of lexicons in which some entry counts as proven although it got there by chance.
CHANCE = 0.05
#: Weights before any label is seen: bias, words said outright, misspelled words, words with a
#: telling beginning, words that aren't proven, quoted terms of any kind.
PRIOR = (-3.0, 4.0, 3.0, 2.0, 1.5, 0.5)

NOTHING, EXACT, MISSPELLED, STEM, UNPROVEN, QUOTED = range(6)


class Lexicon(NamedTuple):
    """Words, word beginnings, and innocent words that only look like a misspelled term.

    ``unproven`` are those of the words that could be rare words met in toxic texts by chance.
    """

    words: tuple[str, ...]
    stems: tuple[str, ...] = ()
    innocent: tuple[str, ...] = ()
    unproven: tuple[str, ...] = ()


class Automaton:
    """The deterministic automaton of a lexicon's trie and all strings within one edit of it."""

    def __init__(self, lexicon: Lexicon):
        children: list[dict[str, int]] = [{}]
        ends: list[int] = [NOTHING]
        fuzzy, long_ends = {0}, set()  # nodes within long words, and where those end
        word, stem, innocent, unproven = 1, 2, 3, 4
        proven = tuple(w for w in lexicon.words if w not in set(lexicon.unproven))
        for kind, terms in ((word, proven), (innocent, lexicon.innocent), (unproven, lexicon.unproven), (stem, lexicon.stems)):
            for term in terms:
                node = 0
                for letter in term:
                    if letter not in children[node]:
                        children[node][letter] = len(children)
                        children.append({})
                        ends.append(NOTHING)
                    node = children[node][letter]
                    if kind == word and len(term) >= FUZZY_LETTERS:
                        fuzzy.add(node)
                ends[node] = kind
                if kind == word and len(term) >= FUZZY_LETTERS:
                    long_ends.add(node)
        letters = sorted({letter for node in children for letter in node})
        found = -1  # a word beginning was read: whatever follows, the word counts

        def follow(state: tuple[int, int], letter: str | None):
            node, edits = state
            below = children[node]
            if letter in below:
                yield below[letter], edits
            if edits == 0 and node in fuzzy:
                yield node, 1
                for child in below.values():
                    yield child, 1
                    if letter in children[child]:
                        yield children[child][letter], 1

        def close(states) -> frozenset:
            states = {(n, e) for n, e in states if e == 0 or n in fuzzy}
            if any(e == 0 and ends[n] == stem for n, e in states):
                return frozenset({(found, 0)})
            return frozenset((n, e) for n, e in states if e == 0 or (n, 0) not in states)

        def outcome(states: frozenset) -> int:
            if (found, 0) in states:
                return STEM
            if any(e == 0 and ends[n] == word for n, e in states):
                return EXACT
            if any(e == 0 and ends[n] == unproven for n, e in states):
                return UNPROVEN
            if any(e == 0 and ends[n] == innocent for n, e in states):
                return NOTHING
            near = any(e == 1 and n in long_ends for n, e in states)
            shorter = any(e == 0 and c in long_ends for n, e in states for c in children[n].values())
            return MISSPELLED if near or shorter else NOTHING

        numbers, rows, outcomes = {close({(0, 0)}): 0}, [], []
        for states in (order := list(numbers)):
            row = []
            for letter in [None, *letters]:
                after = states if (found, 0) in states else close({x for s in states for x in follow(s, letter)})
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            rows.append(row)
            outcomes.append(outcome(states))
        self.letters, self.outcomes = letters, np.array(outcomes, np.int8)
        self.steps = np.array(rows, np.int32).reshape(-1)
        self.width = len(letters) + 1

    def run(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What each word is; ``letters`` holds letter numbers, words are given by their bounds."""
        states, active, at = np.zeros(len(starts), np.int32), np.arange(len(starts)), starts.copy()
        while len(active):
            states[active] = self.steps[states[active] * self.width + letters[at]]
            at += 1
            more = at < ends[active]
            active, at = active[more], at[more]
        return self.outcomes[states]


class Matcher:
    """Finds the terms of a lexicon in texts."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.numbers = np.full(0x110000, -1, np.int16)
        for i in range(0x110000):
            if chr(i).isalpha():
                self.numbers[i] = 0
        for number, letter in enumerate(automaton.letters, 1):
            self.numbers[ord(letter)] = number

    def terms(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each lower-case text, the start, end and kind of each term."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.numbers[points]
        inside = np.r_[False, letters >= 0]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        kinds = self.automaton.run(letters, starts, ends)
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        for i in np.flatnonzero(kinds):
            row = int(np.searchsorted(bounds, starts[i], "right")) - 1
            found[row].append((int(starts[i] - bounds[row]), int(ends[i] - bounds[row]), int(kinds[i])))
        return found


def is_quoted(text: str, start: int, end: int) -> bool:
    """True if quotation marks open before and close after a term, within its context."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    if before.count('"') % 2 and '"' in after:
        return True
    return any(before.rfind(a) > before.rfind(b) and b in after for a, b in ("“”", "„“", "«»", "‘’"))


def lowered(text: str | None) -> str:
    """Lower case, letter by letter where a letter would become several."""
    low = (text or "").lower()
    return low if text is None or len(low) == len(text) else "".join(c.lower()[0] for c in text)


def _features(texts: list[str | None], matcher: Matcher) -> np.ndarray:
    texts = [lowered(t) for t in texts]
    counts = np.zeros((len(texts), QUOTED))
    for row, terms in enumerate(matcher.terms(texts)):
        for start, end, kind in terms:
            counts[row, (QUOTED if is_quoted(texts[row], start, end) else kind) - 1] += 1
    return np.c_[np.ones(len(texts)), np.log1p(counts)]


class ToxicityModel(NamedTuple):
    """What ``score_toxicity`` needs: a lexicon and the weights of its counts."""

    lexicon: Lexicon
    weights: tuple[float, ...]


def _learn_lexicon(sample: DataFrame, shares: dict[int, float], least: int) -> Lexicon:
    """The terms that toxic texts of a sample use and clean ones don't, and innocent lookalikes."""

    def count(frames):
        words = re.compile(r"[^\W\d_]+")
        for frame in frames:
            seen: dict[str, list[int]] = {}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                found = words.findall(lowered(text))
                stems = Counter(w[:n] for n in STEM_LENGTHS for w in found if len(w) >= n)
                for term in {f"{w}$" for w in found}.union(stem for stem, n in stems.items() if n > 1):
                    seen.setdefault(term, [0, 0])[toxic] += 1
            yield pd.DataFrame({"term": list(seen), "clean": [n[0] for n in seen.values()], "toxic": [n[1] for n in seen.values()]})

    counted = sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term")
    sums = materialize(counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "term-counts")
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    base, needed = texts.get(1, 0) / max(1, sum(texts.values())), math.log(max(1, sums.count()) / CHANCE)
    weight = F.col("toxic") / shares[1]
    often = sums.where((F.col("toxic") >= least) & (weight >= LEAST_PRECISION * (weight + F.col("clean") / shares[0]))).collect()
    places = _places(sample, {r["term"] for r in often})
    telling = {r["term"]: min(r["toxic"], places[r["term"]]) for r in often if places[r["term"]] >= least}
    proven = {r["term"] for r in often if r["term"] in telling and _evidence(telling[r["term"]], r["clean"], base) >= needed}
    telling = {term: n for term, n in telling.items() if term in proven or term[-1] == "$"}
    chosen: list[str] = []
    taken: set[str] = set()
    beginnings: set[str] = set()
    for term in sorted(telling, key=_preference(telling, proven)):
        own = {term[:n] for n in range(1, len(term) + 1)}
        if term not in beginnings and taken.isdisjoint(own):
            chosen.append(term)
            taken.add(term)
            beginnings |= own
    words = tuple(c[:-1] for c in chosen if c[-1] == "$")
    unproven = tuple(w for w in words if f"{w}$" not in proven)
    lexicon = Lexicon(words, tuple(c for c in chosen if c[-1] != "$"), (), unproven)
    automaton = Automaton(lexicon)

    def lookalikes(frames):
        matcher = Matcher(automaton)
        for frame in frames:
            texts = [lowered(t) for t in frame["text"]]
            found = {t[a:b] for t, terms in zip(texts, matcher.terms(texts)) for a, b, kind in terms if kind == MISSPELLED}
            yield pd.DataFrame({"word": sorted(found)}, dtype=object)

    innocent = sample.where("toxic = 0").mapInPandas(lookalikes, "word string").distinct().orderBy("word").collect()
    return lexicon._replace(innocent=tuple(r["word"] for r in innocent))


def _evidence(toxic: int, clean: int, base: float) -> float:
    """How surely a term is tied to toxic texts, of which there are ``base`` among all.

    Were it not, so many toxic texts among those with the term would come up at most once in e to the
    power of this number.
    """
    n, share = toxic + clean, toxic / (toxic + clean)
    if share <= base:
        return 0.0
    return n * (share * math.log(share / base) + ((1 - share) * math.log((1 - share) / (1 - base)) if clean else 0.0))


def _places(sample: DataFrame, terms: set[str]) -> Counter:
    """In how many different surroundings the toxic texts of a sample use each term.

    Near copies of a text repeat its rare words, but in the same surroundings. Of a text's own
    surroundings of a term, the one with the smallest hash counts, so copies mostly agree on it.
    """

    def find(frames):
        words = re.compile(r"[^\W\d_]+")
        for frame in frames:
            found = set()
            for text in map(lowered, frame["text"]):
                own: dict[str, int] = {}
                for m in words.finditer(text):
                    named = {f"{m[0]}$", *(m[0][:n] for n in STEM_LENGTHS)} & terms
                    if named:
                        around = text[max(0, m.start() - SURROUNDINGS) : m.start()] + "|" + text[m.end() : m.end() + SURROUNDINGS]
                        key = zlib.crc32(around.encode("utf-8", "surrogatepass"))
                        own.update((term, min(key, own.get(term, key))) for term in named)
                found |= set(own.items())
            yield pd.DataFrame(sorted(found), columns=["term", "around"])

    places = sample.where("toxic = 1").mapInPandas(find, "term string, around long").distinct().groupBy("term").count()
    return Counter({r["term"]: r["count"] for r in places.collect()})


def _preference(counts: dict[str, int], proven: set[str]):
    return lambda term: (term not in proven, -counts[term] * (1.05 if term[-1] == "$" else 1), -len(term), term)


def learn_toxicity(
    df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_class: int = TEXTS_PER_CLASS,
) -> ToxicityModel:
    """Learn a lexicon and its weights from the texts that ``labels`` marks with 0 or 1.

    About ``texts_per_class`` distinct texts of each class are used, picked by a hash, so that
    copies of a text count once. Rows with a null id, text or label are left out. Without texts
    of both classes the model has no terms and gives every text the same low score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest")).where("text is not null")
    labelled = materialize(texts.select("id", "digest").join(known, "id").select("digest", "toxic").distinct(), "labelled")
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(Lexicon(()), PRIOR)
    shares = {k: min(1.0, texts_per_class / n) for k, n in totals.items()}
    share: Column = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    picked = labelled.where(hash_share(F.col("digest"), share, "toxicity"))
    sample = materialize(texts.join(F.broadcast(picked), "digest").select("text", "toxic").distinct(), "toxicity-sample")
    # Terms look better on the texts they were chosen from than on others. So each kind of term is
    # weighed on one half of the texts by terms from the other half; then all texts give the terms.
    half = hash_share(F.col("text"), 0.5, "toxicity-terms")
    automaton = Automaton(_learn_lexicon(sample.where(half), shares, -(-LEAST_TEXTS // 2)))
    names = ["exact", "misspelled", "stem", "unproven", "quoted"]

    def measure(frames):
        matcher = Matcher(automaton)
        for frame in frames:
            rows = pd.DataFrame(_features(list(frame["text"]), matcher)[:, 1:], columns=names)
            yield rows.assign(toxic=frame["toxic"].to_numpy())

    rows = sample.where(~half).mapInPandas(measure, ", ".join([*(f"{n} double" for n in names), "toxic int"]))
    rows = rows.groupBy(*names).agg(F.sum("toxic").alias("hits"), F.count("*").alias("n")).toPandas()
    x = np.c_[np.ones(len(rows)), rows[names].to_numpy(float)]
    return ToxicityModel(_learn_lexicon(sample, shares, LEAST_TEXTS), _fit(x, rows["hits"].to_numpy(float), rows["n"].to_numpy(float)))


def _fit(x: np.ndarray, hits: np.ndarray, n: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, drawn towards ``PRIOR`` where rows say little."""
    prior = np.array(PRIOR)
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (hits - n * p) - (w - prior)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``score``, from 0 to 1, higher for toxic texts.

    A null or empty text gets the score of a text without any term. Repeated rows each come
    back.
    """
    automaton = Automaton(model.lexicon)
    weights = np.array(model.weights)

    def scorer():
        matcher = Matcher(automaton)
        return lambda texts: {"score": 1 / (1 + np.exp(-_features(texts, matcher) @ weights))}

    return scan_texts(df, {"id": id_col, "text": text_col}, "score double", scorer).withColumnRenamed("id", id_col)
