"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

An Aho-Corasick automaton over all pieces reads a word once.  At each position
its output links give every piece that ends there, and the best way to reach
the position is kept, as in Viterbi's algorithm.

In a merge-based vocabulary (BPE) the best way is the one that merging would
take: a piece may follow another only if merging the text of both gives just
these two pieces.  Exactly one piece fits at each position, so the result is
the same as merging step by step.  Signs without a piece are spelled in bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from casework.llm.blocks import slices
from casework.sources.tables import read_table

SPACE = "▁"
#: Words and pairs of pieces that a task remembers before it starts anew.
_REMEMBERED = 300_000
_BATCH_BYTES = 2 << 20


class _Remembered(dict):
    """Results of a function by its argument."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        found = self[key] = self.find(key)
        return found


class Pieces:
    """A vocabulary of pieces: ``encode`` gives little-endian 32-bit piece ids, ``decode`` the text."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.vocab_size()
        self.names = [vocabulary.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.names[i][1:-1], 16): i for i in range(size) if vocabulary.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary can't spell signs in bytes, so texts couldn't be restored")
        usual = [i for i in range(size) if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
        if any(SPACE in self.names[i].lstrip(SPACE) for i in usual):
            raise ValueError("pieces that run across words aren't supported")
        self.rank = {self.names[i]: (-vocabulary.get_score(i), i) for i in usual}
        self.signs = {name for name in self.rank if len(name) == 1}
        self.automaton = ahocorasick.Automaton()
        for name, (_, i) in self.rank.items():
            self.automaton.add_word(name, (len(name), i))
        self.automaton.make_automaton()
        known = set(usual)
        self.texts = [self.names[i].replace(SPACE, " ").encode() if i in known else b"" for i in range(size)]
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        # A word is cut at signs that no piece has, as nothing merges across them.
        apart = "".join(re.escape(c) for c in "\t\n\r" if not any(c in name for name in self.rank))
        self.words = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if apart else ""))
        self.follows = _Remembered(self._follows)
        self.encoded = _Remembered(self._encode_word)

    def _merge(self, text: str) -> list[str]:
        """Merge signs step by step, the best-ranked neighbours first."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, (np.inf,))[0] for a, b in zip(parts, parts[1:], strict=False)]
            if not ranks or (best := min(ranks)) == np.inf:
                return parts
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, pair: tuple[int, int]) -> bool:
        one, two = self.names[pair[0]], self.names[pair[1]]
        return self._merge(one + two) == [one, two]

    def _encode_word(self, word: str) -> bytes:
        # For each position the piece that ends there; -1: a sign in bytes.
        last: list[int | None] = [None] * (len(word) + 1)
        last[0] = -1
        follows, reached = self.follows, 0

        def spell(upto: int) -> None:
            nonlocal reached
            while reached < upto:
                reached += 1
                if last[reached] is None and word[reached - 1] not in self.rank:
                    last[reached] = -1

        in_bytes = not self.signs.issuperset(word)
        for end, (length, piece) in self.automaton.iter(word):
            if in_bytes:
                spell(end)
            end += 1
            if last[end] is None and (before := last[end - length]) is not None and (before < 0 or follows[before, piece]):
                last[end] = piece
        if in_bytes:
            spell(len(word))
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= len(self.names[piece])
            else:
                at -= 1
                ids += [self.bytes[b] for b in reversed(word[at].encode())]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        parts = text.split(SPACE)  # the sign itself is spelled in bytes
        marked = [SPACE + parts[0].replace(" ", SPACE), *(part.replace(" ", SPACE) for part in parts[1:])]
        sign = np.array([self.bytes[b] for b in SPACE.encode()], "<i4").tobytes()
        return sign.join(b"".join(map(self.encoded.__getitem__, self.words.findall(part))) for part in marked)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode(errors="replace")


_open: dict[str, Pieces] = {}


def _pieces(name: str) -> Pieces:
    """The vocabulary that the driver sent to all tasks, read once per worker."""
    if name not in _open:
        with open(SparkFiles.get(name), "rb") as file:
            _open[name] = Pieces(file.read())
    return _open[name]


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``pieces``, the ids of each text's pieces, and ``restored``.

    ``restored`` tells whether decoding gave the same text again.  A null or empty text has no
    pieces.  ``model_path`` is a SentencePiece model that can spell signs in bytes.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _pieces(name)
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "text_", _BATCH_BYTES):
                texts = part["text_"].to_pylist()
                ids = [np.frombuffer(vocabulary.encode(x), "<i4") for x in texts]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                restored = [vocabulary.decode(x.tolist()) == y for x, y in zip(ids, texts, strict=True)]
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield from pa.table({**{c: part[c] for c in keep}, "pieces": found, "restored": restored}).to_batches()

    schema = docs.select(*keep).schema.add("pieces", T.ArrayType(T.IntegerType())).add("restored", "boolean")
    return docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("text_")).mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model_path: str, pieces: str = "pieces", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with the ``text`` of each list of piece ids; null or no pieces give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_pieces(name).decode(ids or []) for ids in batch["pieces_"].to_pylist()]
            yield pa.record_batch({**{c: batch[c] for c in keep}, "text": pa.array(texts, pa.string())})

    schema = encoded.select(*keep).schema.add("text", "string")
    return encoded.select(*keep, F.col(pieces).alias("pieces_")).mapInArrow(decode, schema)


def default_model(tokenizer_dir: str | None = None) -> str:
    """The path of the piece vocabulary; its folder defaults to the variable TOKENIZER_DIR."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_texts(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), default_model())
