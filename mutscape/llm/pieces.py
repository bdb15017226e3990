"""Encode texts into the pieces of a trained SentencePiece model, and decode them.

Texts are cut into marked words. The distinct words of a block are sorted, which lays them
out as a depth-first walk over their trie, and every word goes on from the forward states of
the prefix that it shares with the word before.

For a model of the BPE type, the state of a prefix isn't a best sum of scores, which could
differ from what merging gives: it is the last piece of the prefix's own encoding. A piece
can follow a prefix exactly if merging the prefix's last piece and it leaves both as they
are, and one piece does. The result equals that of merging.
"""

import functools
import re
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.llm.common import scan_texts

MARK = "▁"
#: Distinct words that a process remembers, and pairs of pieces for each of them.
REMEMBERED, PAIRS_PER_WORD = 800_000, 2


class PieceCoder:
    """Encodes and decodes with one BPE model that falls back to bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.raw: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(known.get_piece_size()):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.raw.append(bytes([int(piece[1:-1], 16)]))
            elif known.is_control(i) or known.is_unknown(i):
                self.raw.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, known.get_score(i)
                self.raw.append(piece.replace(MARK, " ").encode())
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.ids):
            raise ValueError("the model has pieces that go on past the end of a word")
        # The lengths of pieces by their last three letters, longest first. Shorter pieces may end there too.
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                sizes.setdefault(piece[-3:], {1, 2} if piece[-2:] in self.ids else {1}).add(len(piece))
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        # Ids as 32-bit numbers in bytes, which take less room and time than lists of numbers.
        self.codes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.byte_codes = [np.int32(i).tobytes() for i in self.byte_ids]
        # Words used lately, and those used before them; what is used again moves to the first.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Whether a piece can follow another, by both ids in one number.
        self.pairs: dict[int, bool] = {}
        plain = [piece for piece in sorted(self.ids, key=lambda p: (-len(p), p)) if MARK not in piece][:400]
        probe = " ".join(a + b for a, b in zip(plain, reversed(plain)))
        if self.encode([probe])[0] != known.encode(probe):
            raise ValueError("the model doesn't encode by merging pairs, so it isn't of the BPE type")

    def merged(self, text: str) -> list[str]:
        """Merge neighbours into the piece of the highest score until none is left."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """True if merging two pieces' letters gives back the two pieces."""
        return self.merged(left + right) == [left, right]

    def learn(self, words: set[str]) -> None:
        """Encode distinct words in sorted order, sharing the states of common prefixes."""
        if len(self.pairs) > PAIRS_PER_WORD * REMEMBERED:
            self.pairs.clear()
        ids, pairs, sizes, codes = self.ids, self.pairs, self.sizes, self.codes
        last: list[int] = [0]  # where the last piece of each prefix of the word begins
        tails: list[int] = [-1]  # the id of that piece, shifted to leave room for the next one's
        before = ""
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], tails[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for size in sizes.get(word[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                    if size > end:
                        continue
                    start = end - size
                    piece = ids.get(word[start:end])
                    if piece is not None:
                        if start == 0:
                            break
                        pair = tails[start] + piece
                        if (fits := pairs.get(pair) if tails[start] >= 0 else None) is None:
                            fits = self._fits(word[last[start] : start], word[start:end])
                            if tails[start] >= 0:
                                pairs[pair] = fits
                        if fits:
                            break
                else:
                    start, piece = end - 1, None  # a letter without a piece is written as bytes
                last.append(start)
                tails.append(-1 if piece is None else piece << 32)
            before, found, end = word, [], len(word)
            while end:
                piece, end = word[last[end] : end], last[end]
                found.append(codes.get(piece) or b"".join([self.byte_codes[b] for b in piece.encode()]))
            found.reverse()
            self.words[word] = b"".join(found)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The piece ids of each text; none for a null or empty one."""
        cut = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")
        parts = [cut.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.words) > REMEMBERED // 2:
            self.words, self.older = {}, self.words
        new = set(chain.from_iterable(parts)).difference(self.words)
        known = new & self.older.keys()
        self.words.update((word, self.older[word]) for word in known)
        self.learn(new - known)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, p)), np.int32).tolist() for p in parts]

    def decode(self, ids: list[int] | None) -> str:
        """The text that pieces stand for; bytes that aren't valid UTF-8 are replaced."""
        return b"".join([self.raw[i] for i in ids or ()]).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """The process's own coder of a model, kept for later tasks."""
    return PieceCoder(model)


def encode_texts(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``pieces`` (an array of ids), ``n_pieces`` and ``exact``.

    ``exact`` tells whether decoding gives the text back. It doesn't where a text holds the
    model's own word mark, which decodes to a space. A null or empty text has no pieces.
    """
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def scorer():
        own = coder(model.value)

        def score(texts):
            pieces = own.encode(texts)
            exact = [own.decode(p) == (t or "") for p, t in zip(pieces, texts)]
            return {"pieces": pieces, "exact": exact}

        return score

    found = scan_texts(df, {"id": id_col, "text": text_col}, "pieces array<int>, exact boolean", scorer)
    return found.select(F.col("id").alias(id_col), "pieces", F.size("pieces").cast("long").alias("n_pieces"), "exact")


def decode_texts(df: DataFrame, model_file: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """The input with a column ``text_col`` decoded from its piece ids; null ids give "" ."""
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def decoded(column: pd.Series) -> pd.Series:
        return column.map(coder(model.value).decode)

    return df.withColumn(text_col, F.pandas_udf(decoded, "string")(pieces_col))
