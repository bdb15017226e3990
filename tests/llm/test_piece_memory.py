"""Piece encoding while words are forgotten and learnt again. All texts are made up for the tests."""

import os
import random

import pytest

from mutscape.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_models_own_with_little_memory(model, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_proto=model)
    monkeypatch.setattr(pieces, "REMEMBERED", 40)
    coder = pieces.PieceCoder(model)
    pick = random.Random(1)
    common = ["the", "and", "häuser", "training", "données"]
    for _ in range(30):
        texts = [" ".join(pick.choices(common, k=5) + ["".join(pick.choices("abcdeéß ", k=12)) for _ in range(5)]) for _ in range(3)]
        assert coder.encode(texts) == own.encode(texts)
    assert len(coder.words) + len(coder.older) < 200


def test_remembered_words_take_four_bytes_a_piece(model):
    coder = pieces.PieceCoder(model)
    found = coder.encode(["zqxjkvw", "häuser ☃"])
    assert sum(len(coder.words[word]) for word in ("▁zqxjkvw", "▁häuser", "▁☃")) == 4 * sum(map(len, found))


def test_other_kinds_of_models_are_refused(model, monkeypatch):
    import sentencepiece

    class Other(sentencepiece.SentencePieceProcessor):
        def encode(self, text, **_):  # stands for a model that cuts words in another way
            return [self.piece_to_id(c) for c in text]

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Other)
    with pytest.raises(ValueError, match="BPE"):
        pieces.PieceCoder(model)
