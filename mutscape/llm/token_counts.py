"""Count a text's tokens, and count again after edits without encoding the whole text anew.

A text is cut into segments where white space follows something else. No token of a byte-level
BPE whose split pattern starts words with a space crosses such a place, so each segment can be
counted alone. A segment tree over them holds sums of characters and tokens. An edit encodes
only the segments that it touches, with a neighbour where it reaches a segment's edge, and
updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.llm.common import scan_texts

#: How the vocabulary's own training cut texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a segment, at least.
SEGMENT = 400

#: A change of a text: start, end (exclusive) and the new text.
Edit = tuple[int, int, str]


class TokenTree:
    """The segments of one text, with a binary tree of their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int]):
        cut = re.compile(r"(?<=\S)(?=\s)")
        self.count, self.encoded = count, 0
        self.parts: list[str] = []
        start = 0
        while start < len(text):
            found = cut.search(text, start + SEGMENT)
            end = found.start() if found else len(text)
            self.parts.append(text[start:end])
            start = end
        self.size = 1 << max(0, len(self.parts) - 1).bit_length()
        self.parts += [""] * (self.size - len(self.parts))
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, part in enumerate(self.parts):
            self.chars[self.size + i], self.tokens[self.size + i] = len(part), count(part) if part else 0
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.parts)

    def _segment_at(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where the segment begins."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def _set(self, i: int, part: str) -> None:
        node = self.size + i
        self.parts[i], self.chars[node], self.tokens[node] = part, len(part), self.count(part) if part else 0
        self.encoded += len(part)
        while node := node // 2:
            self._add_up(node)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` and update the counts."""
        length = self.chars[1]
        start, end = min(start, length), min(max(start, end), length)
        # The characters on both sides belong to it: they decide whether a cut is still one.
        first, begin = self._segment_at(max(0, start - 1)) if length else (0, 0)
        last, last_begin = self._segment_at(min(end, length - 1)) if length else (0, 0)
        head, tail = self.parts[first][: start - begin], self.parts[last][end - last_begin :]
        self._set(first, head + new + tail)
        for i in range(first + 1, last + 1):
            if self.parts[i]:
                self._set(i, "")


def count_tokens(
    df: DataFrame,
    rank_file: str,
    edits: Callable[[], Callable[[list[str | None]], Iterable[list[Edit]]]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id and ``n_tokens``; with ``edits`` also the count after them.

    ``rank_file`` holds a byte-level vocabulary, one base64 token and its rank per line.
    ``edits()`` runs once per task and returns a function that gives each text's edits; those
    of one text don't overlap and are in order. ``n_tokens_edited`` is the count after them and
    ``n_encoded`` the characters that were encoded for it. A null or empty text has no tokens.
    """
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def scorer():
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        count = lambda text: len(encoding.encode_ordinary(text))
        find = edits() if edits else lambda texts: [[] for _ in texts]

        def score(texts):
            before, after, encoded = [], [], []
            for text, changes in zip(texts, find(texts)):
                tree = TokenTree(text or "", count)
                before.append(tree.n_tokens)
                for change in reversed(changes):
                    tree.edit(*change)
                after.append(tree.n_tokens)
                encoded.append(tree.encoded)
            return {"n_tokens": before, "n_tokens_edited": after, "n_encoded": encoded}

        return score

    found = scan_texts(df, {"id": id_col, "text": text_col}, "n_tokens long, n_tokens_edited long, n_encoded long", scorer)
    more = ["n_tokens_edited", "n_encoded"] if edits else []
    return found.select(F.col("id").alias(id_col), "n_tokens", *more)
