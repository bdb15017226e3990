"""Find credentials in texts through a trigram index.

From each rule's regular expression follows which three-byte sequences a matching text must
hold, as nested ANDs and ORs. Every block of texts gets an inverted index from trigram to
rows; a rule's query intersects and unites those postings, and only rows that remain are
searched with the expression itself. A rule without any mandatory trigram, such as a run of
hexadecimal digits, searches every row.
"""

from __future__ import annotations

import re
from re import _parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.llm.common import map_texts, scan_texts


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 0


#: The rules whose findings are reported on their own, in the order used to break ties.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: A private key from its first line to its last one. Without an end line it goes on as long as
#: headers and base64 follow; line breaks may be escaped, and lines quoted or indented.
PRIVATE_KEY = r"""(?x)
    -----BEGIN\ [A-Z\ ]*PRIVATE\ KEY-----
    (?: (?:(?!-----)[\s\S])*+ -----END\ [A-Z\ ]*PRIVATE\ KEY-----
      | (?: (?:\\+[nr]?|[^A-Za-z0-9+/\\])*+ (?:Proc-Type|DEK-Info):\x20*[^\s\\]+ )*+
        (?: (?:\\+[nr]?|[^A-Za-z0-9+/\\])*+ (?:[A-Za-z0-9+/]|\\/){16,}+ =* )*+
        (?: (?:\\+[nr]?|[^A-Za-z0-9+/\\])++ [A-Za-z0-9+/]++ (?: =+ | (?=[\x20\t"',;]*(?:[\r\n\\]|\Z)) ) )?
    )"""

#: Further well-known credential formats.
MORE_RULES = (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
)

#: A query that every text satisfies.
ANY: tuple = ("and", ())
#: Alternative strings followed at once; beyond that a query only gets weaker, never wrong.
MOST_STRINGS = 64


def trigram_query(pattern: str, flags: int = 0) -> tuple:
    """The trigrams that a match must hold: ("and" | "or", parts) or ("has", three bytes).

    Letters are lower case, as in the index.
    """
    return _query(_parser.parse(pattern, flags))


def _all_of(parts: list[tuple]) -> tuple:
    parts = [p for p in dict.fromkeys(parts) if p != ANY]
    return parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _any_of(parts: list[tuple]) -> tuple:
    parts = list(dict.fromkeys(parts))
    return ANY if ANY in parts or not parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _contains(text: str) -> tuple:
    raw = text.encode()
    return _all_of([("has", raw[i : i + 3].lower()) for i in range(len(raw) - 2)])


def _strings(item: tuple) -> set[str] | None:
    """Every string that one piece of an expression can match, or None if too many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "AT":
        return {""}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v) for _, v in value}
    if kind == "SUBPATTERN":
        return _sequence(value[3])
    if kind == "BRANCH":
        each = [_sequence(branch) for branch in value[1]]
        return None if None in each else _few(set().union(*each))
    if kind == "MAX_REPEAT" and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _few(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= MOST_STRINGS else None


def _sequence(items) -> set[str] | None:
    found: set[str] | None = {""}
    for item in items:
        more = _strings(item)
        found = None if more is None or found is None else _few({a + b for a in found for b in more})
        if found is None:
            return None
    return found


def _query(items) -> tuple:
    parts, run = [], {""}
    for item in items:
        more = _strings(item)
        joined = None if more is None else _few({a + b for a in run for b in more})
        if joined is not None:
            run = joined
            continue
        parts.append(_any_of([_contains(s) for s in run]))
        run = more or {""}
        kind, value = str(item[0]), item[1]
        if more is None and kind == "SUBPATTERN":
            parts.append(_query(value[3]))
        elif more is None and kind == "BRANCH":
            parts.append(_any_of([_query(branch) for branch in value[1]]))
        elif more is None and kind == "MAX_REPEAT" and value[0] > 0:
            parts.append(_query(value[2]))
    return _all_of([*parts, _any_of([_contains(s) for s in run])])


def _terms(query: tuple) -> set[bytes]:
    return {query[1]} if query[0] == "has" else set().union(*map(_terms, query[1]))


class TrigramIndex:
    """Inverted indexes from the trigrams that some query needs to the rows of a block."""

    def __init__(self, queries: list[tuple]):
        self.terms = sorted(set().union(*map(_terms, queries)))
        used = sorted(set(b"".join(self.terms)))
        self.classes = np.zeros(256, np.int32)
        for number, byte in enumerate(used, 1):
            self.classes[byte] = number
            self.classes[ord(chr(byte).upper()) if byte < 128 else byte] = number
        self.base = len(used) + 1
        self.slots = np.full(self.base**3, -1, np.int32)
        for number, term in enumerate(self.terms):
            a, b, c = (int(self.classes[x]) for x in term)
            self.slots[(a * self.base + b) * self.base + c] = number

    def postings(self, texts: list[bytes]) -> dict[bytes, np.ndarray]:
        """For each trigram, the ascending numbers of the texts that hold it."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        data = self.classes[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
        codes = (data[:-2] * self.base + data[1:-1]) * self.base + data[2:] if len(data) > 2 else data[:0]
        numbers = self.slots[codes]
        at = np.flatnonzero(numbers >= 0)
        pairs = np.unique(numbers[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, "right"))
        terms, rows = np.divmod(pairs, max(1, len(texts)))
        bounds = np.searchsorted(terms, np.arange(len(self.terms) + 1))
        return {t: rows[bounds[i] : bounds[i + 1]] for i, t in enumerate(self.terms)}


def matching_rows(query: tuple, postings: dict[bytes, np.ndarray], n_rows: int) -> np.ndarray:
    """The rows that satisfy a trigram query."""
    if query[0] == "has":
        return postings[query[1]]
    if query == ANY:
        return np.arange(n_rows)
    lists = sorted((matching_rows(part, postings, n_rows) for part in query[1]), key=len)
    rows = lists[0]
    for other in lists[1:]:
        rows = np.intersect1d(rows, other, assume_unique=True) if query[0] == "and" else np.union1d(rows, other)
    return rows


def finder(rules: tuple[Rule, ...]):
    """A function from texts to each one's (start, number of the rule, end), in this order."""
    queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
    compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
    index = TrigramIndex(queries)

    def find(texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        texts = [t or "" for t in texts]
        postings = index.postings([t.encode() for t in texts])
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, query, regex) in enumerate(zip(rules, queries, compiled)):
            for row in matching_rows(query, postings, len(texts)).tolist():
                for m in regex.finditer(texts[row]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[row].append((m.start(), number, m.end()))
        return [sorted(row) for row in found]

    return find


def find_secrets(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
) -> DataFrame:
    """One row per input row: its id and ``spans``, an array of (kind, start, end).

    Offsets count code points, ``end`` is exclusive. Matches of one rule don't overlap; those
    of different rules may. Spans are in order of start, then of the rules. A null or empty
    text has no spans; repeated rows each come back.
    """

    def scorer():
        find = finder(rules)
        return lambda texts: {"spans": [[f"{rules[k].kind}:{a}:{b}" for a, k, b in row] for row in find(texts)]}

    raw = scan_texts(df, {"id": id_col, "text": text_col}, "spans array<string>", scorer)
    part = lambda span, i: F.split_part(span, F.lit(":"), F.lit(i))
    spans = F.transform(
        "spans",
        lambda s: F.struct(
            part(s, 1).alias("kind"), part(s, 2).cast("long").alias("start"), part(s, 3).cast("long").alias("end")
        ),
    )
    return raw.select(F.col("id").alias(id_col), spans.alias("spans"))


def redactions(rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mark: str = "[secret]"):
    """A function from texts to each one's edits (start, end, mark) that hide its secrets.

    Secrets that overlap or touch become one mark.
    """
    find = finder(rules)

    def merged(spans):
        edits: list[tuple[int, int, str]] = []
        for start, _, end in spans:
            if edits and start <= edits[-1][1]:
                edits[-1] = (edits[-1][0], max(end, edits[-1][1]), mark)
            else:
                edits.append((start, end, mark))
        return edits

    return lambda texts: [merged(spans) for spans in find(texts)]


def redact_secrets(
    df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mark: str = "[secret]"
) -> DataFrame:
    """The input with every secret in its texts replaced by ``mark``; other columns stay.

    Null texts stay null.
    """

    def mapper():
        find = redactions(rules, mark)

        def redacted(text, edits):
            for start, end, new in reversed(edits):
                text = text[:start] + new + text[end:]
            return text

        return lambda texts: [redacted(*x) for x in zip(texts, find(texts))]

    return map_texts(df, text_col, mapper)
