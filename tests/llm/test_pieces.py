"""Piece encoding against the library that the vocabulary comes from, and round trips."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from casework.llm import pieces

TEXTS = ["", " ", "a", "  two  spaces ", "line\nbreak\t\tand tab", "日本語 😀 é", "=" * 70, "    indented code", "A" * 300]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.default_model()


def test_same_pieces_as_merging(model):
    with open(model, "rb") as file:
        ours = pieces.Pieces(file.read())
    theirs, draw = SentencePieceProcessor(model_file=model), random.Random(1)
    for text in [*TEXTS, *("".join(draw.choices("aeioutnrs hd.,\n", k=200)) for _ in range(100))]:
        assert np.frombuffer(ours.encode(text), "<i4").tolist() == theirs.encode(text)


def test_round_trip(spark, model):
    texts = [*TEXTS, None, "the sign ▁ itself"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode_texts(docs, model)
    assert encoded.where("not restored").count() == 0
    assert {r.doc_id: r.text for r in pieces.decode_texts(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
