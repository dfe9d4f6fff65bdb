"""Align the tokens that two tokenizers give for the same texts.

Both tokenizers cut the same bytes, so their tokens are two rows of intervals.
All intervals are sorted by start; a group ends where the next start reaches the
greatest end so far, which is where tokens of both sides end together.  Within a
group, each token is linked with the other side's tokens that overlap it.

A pair of linked ids counts once for each document that has it.  Texts are
handled in blocks of a few megabytes.  A block hands on its distinct pairs with
the number of its documents that have them.  So what Spark adds up are pairs of
blocks, not of tokens, and every text is encoded once.

Most links are of a few common pairs.  Their counts go to all tasks, which add
them up where the documents lie.  Only what is left, the rare pairs, meets its
counts in a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casework.llm.blocks import slices
from casework.sources.sinks import stage, work_dir
from casework.sources.tables import read_table

#: Bytes of text in a block.
BLOCK = 4 << 20

#: At most so many pairs are common, however large the corpus: each has at least this part of all counts.
COMMON = 1 << 20

#: How the byte-level vocabulary cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
# A pair of ids is one number, the A id times 2**32 plus the B id.  Rows of documents have
# pairs and times, the one row of their block has distinct and documents.
_ENCODED = f"block long, id long, {_DOCUMENT}, pairs array<long>, times array<int>, distinct array<long>, documents array<int>"
_JUDGED = f"block long, id long, {_DOCUMENT}, pairs array<long>, times array<int>, n_best long, count_sum long"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class _Vocabulary:
    """The bytes of all tokens."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(x) for x in tokens], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a row of tokens."""
        length = self.length[ids]
        place = np.repeat(self.first[ids] - np.cumsum(length) + length, length)
        place += np.arange(len(place))
        return self.data[place]


class ByteTokens(_Vocabulary):
    """A byte-level vocabulary: a file with a token in base 64 and its rank on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        names = {rank: token for token, rank in ranks.items()}
        super().__init__([names.get(i, b"") for i in range(max(names) + 1)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + x) for x in texts]


class PieceTokens(_Vocabulary):
    """A SentencePiece vocabulary, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        super().__init__([bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _vocabulary(kind: type, path: str) -> ByteTokens | PieceTokens:
    return kind(path)


@lru_cache(maxsize=1)
def _names(size: int) -> np.ndarray:
    """Each id in decimal with each sign that may follow it, at 4 * id + sign."""
    return np.array([f"{i}{sign}".encode() for i in range(size) for sign in (",", "|", ";", "")], object)


class Side:
    """The tokens of a block's texts by one vocabulary, with their byte offsets in all texts together."""

    def __init__(self, ids: np.ndarray, text: np.ndarray, vocabulary: _Vocabulary):
        self.ids, self.text = ids, text
        length = vocabulary.length[ids]
        self.end = np.cumsum(length)
        self.start = self.end - length


def _encoded(texts: list[str], vocabulary: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts' tokens, and the text of each."""
    encoded = vocabulary.encode(texts)
    text = np.repeat(np.arange(len(texts)), [len(x) for x in encoded])
    return np.fromiter(chain.from_iterable(encoded), np.int64, len(text)), text


def _sides(texts: pa.Array, vocabularies: tuple[_Vocabulary, ...]) -> list[Side]:
    """The tokens of all texts that every vocabulary spells byte by byte, a space put before each."""
    full = texts.fill_null("").to_pylist()
    data = np.frombuffer((" " + " ".join(full)).encode(), np.uint8)
    length = pc.binary_length(texts.fill_null("").cast(pa.binary())).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    spelled, found = length > 1, []
    for vocabulary in vocabularies:
        ids, text = _encoded(full, vocabulary)
        spelled &= np.bincount(text, vocabulary.length[ids], len(full)) == length
        other = vocabulary.spell(ids[spelled[text]]) != data[np.repeat(spelled, length)]
        spelled[np.repeat(np.flatnonzero(spelled), length[spelled])[other]] = False
        found.append((ids, text))
    return [Side(ids[spelled[text]], text[spelled[text]], v) for (ids, text), v in zip(found, vocabularies, strict=True)]


def coalesce(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of ``a`` and of ``b``."""
    start, end = np.concatenate((a.start, b.start)), np.concatenate((a.end, b.end))
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.zeros(len(order), bool)
    breaks[1:] = start[order][1:] >= reached[:-1]
    del start, end, reached  # a block's largest arrays
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    return group[: len(a.ids)], group[len(a.ids) :]


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an ``a`` token and a ``b`` token whose byte ranges overlap, by ``a`` token."""
    first = np.searchsorted(b.end, a.start, "right")
    times = np.searchsorted(b.start, a.end, "left") - first
    left = np.repeat(np.arange(len(a.ids)), times)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(times) - times - first, times)


def _last(values: np.ndarray) -> np.ndarray:
    """Which of sorted values are the last of their kind."""
    return np.append(values[1:] != values[:-1], True)[: len(values)]


def _written(a: Side, b: Side, groups: tuple[np.ndarray, np.ndarray], texts: int, names: np.ndarray) -> list[str]:
    """The digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
    sizes = [np.bincount(x) for x in groups]
    written = np.empty(len(a.ids) + len(b.ids), np.int64)
    written[np.arange(len(a.ids)) + (np.cumsum(sizes[1]) - sizes[1])[groups[0]]] = 4 * a.ids + _last(groups[0])
    written[np.arange(len(b.ids)) + np.cumsum(sizes[0])[groups[1]]] = 4 * b.ids + np.where(_last(b.text), 3, 2 * _last(groups[1]))
    parts, ends = names[written].tolist(), np.cumsum([0, *np.bincount(a.text, minlength=texts) + np.bincount(b.text, minlength=texts)]).tolist()
    return [hashlib.sha256(b"".join(parts[i:j])).hexdigest() if i < j else "" for i, j in zip(ends, ends[1:], strict=False)]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values as they first occur, and the place of each value among them."""
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy().astype(np.int64)


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def align_block(block: int, ids: pa.Array, texts: pa.Array, first: ByteTokens, second: PieceTokens) -> pa.Table:
    """A row for each text and one with the block's distinct pairs of linked ids."""
    (a, b), n = _sides(texts, (first, second)), len(texts)
    groups = coalesce(a, b)
    n_groups = np.bincount(a.text[_last(groups[0])], minlength=n)
    digests = pa.array(_written(a, b, groups, n, _names(max(len(first.length), len(second.length)))), pa.string())
    del groups  # as large as the links
    left, right = overlaps(a, b)
    known, at = _distinct(a.ids[left] << 32 | b.ids[right])
    size = max(1, len(known))
    own, place = _distinct(a.text[left] * size + at)  # by text, as the links are
    ends = np.searchsorted(own // size, np.arange(n + 1))
    rows = pa.table(
        {
            "block": pa.array(np.full(n, block)),
            "id": ids,
            "n_a": np.bincount(a.text, minlength=n),
            "n_b": np.bincount(b.text, minlength=n),
            "n_groups": n_groups,
            "n_links": np.bincount(a.text[left], minlength=n),
            "groups_sha256": digests,
            "pairs": _lists(ends, known[own % size]),
            "times": _lists(ends, np.bincount(place).astype(np.int32)),
        }
    )
    documents = np.bincount(own % size, minlength=size)[: len(known)].astype(np.int32)
    one = np.array([0, len(known)])
    pairs = {"block": [block], "distinct": _lists(one, known), "documents": _lists(one, documents)}
    return pa.concat_tables([rows, pa.table(pairs)], promote_options="default")


def judge(documents: pa.Table, counted: pa.Table) -> pa.Table:
    """Add the counts of the pairs in ``counted`` to their documents, which keep only their other pairs."""
    lists, n = documents["pairs"].combine_chunks(), documents.num_rows
    pairs, times = lists.flatten(), documents["times"].combine_chunks().flatten().to_numpy()
    text = np.repeat(np.arange(n), lists.value_lengths().to_numpy())
    place = pc.index_in(pairs, counted["pair"].combine_chunks())
    known, place = place.is_valid().to_numpy(zero_copy_only=False), place.drop_null().to_numpy()
    changed = {}
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        changed[name] = documents[name].to_numpy().copy()
        np.add.at(changed[name], text[known], times[known] * counted[column].to_numpy()[place].astype(np.int64))
    ends = np.append(0, np.cumsum(np.bincount(text[~known], minlength=n)))
    changed |= {"pairs": _lists(ends, pairs.to_numpy()[~known]), "times": _lists(ends, times[~known])}
    return pa.table({c: changed.get(c, documents[c]) for c in documents.column_names})


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK, common_pairs: int = COMMON) -> DataFrame:
    """How the tokens of two vocabularies cover each text, a space put before it.

    ``byte_path`` is a byte-level vocabulary of ranks (A), ``piece_path`` a SentencePiece
    model (B).  A row for each row of ``docs``, repeated ones included: doc_id, the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links`` (overlapping A-B tokens), ``n_best`` (links whose pair of ids
    is in as many documents as any pair with the same A id), ``count_sum`` (documents with the link's
    pair, over all links) and ``groups_sha256``.  A null or empty text has no tokens, nor has one that
    the tokens of a vocabulary don't spell: zeros and ''.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    for path in (byte_path, piece_path):
        spark.sparkContext.addFile(path)
    names = [x.rsplit("/", 1)[-1] for x in (byte_path, piece_path)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (_vocabulary(kind, SparkFiles.get(name)) for kind, name in zip((ByteTokens, PieceTokens), names, strict=True))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "text", block_bytes):
                yield from align_block(block, part["id"].combine_chunks(), part["text"].combine_chunks(), first, second).to_batches()
                block += 1

    # Written before anything reads it: a block's number and contents then stay as they are.
    staged = work_dir(spark, "aligned-tokens")
    docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(encode, _ENCODED).write.parquet(staged)
    asked = spark.read.parquet(staged).where("distinct is not null").select("block", F.explode(F.arrays_zip(F.col("distinct").alias("pair"), "documents")).alias("asked")).select("block", "asked.*")
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("count"))
    # At most as many rows for an A id as there are B ids.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = stage(counts.withColumn("best", F.col("count") == F.max("count").over(same_a)), "token-pairs")
    least = math.ceil((counts.agg(F.sum("count")).first()[0] or 0) / common_pairs)
    common = counts.where(F.col("count") >= least)
    known = common.toArrow()

    def judge_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1)).tolist()
            for i, j in pairwise([*starts, batch.num_rows]):
                yield from judge(pa.Table.from_batches([batch.slice(i, j - i)]), known).to_batches()

    def judge_rare(documents: pa.Table, counted: pa.Table) -> pa.Table:
        return judge(documents, counted).rename_columns({"id": "doc_id"}).select([x.split()[0] for x in ALIGNED.split(", ")])

    documents = spark.read.parquet(staged).where("distinct is null").drop("distinct", "documents").withColumns({c: F.lit(0).cast("long") for c in ("n_best", "count_sum")})
    documents = documents.mapInArrow(judge_common, _JUDGED)
    rare = asked.drop("documents").join(F.broadcast(common), "pair", "left_anti").join(counts.where(F.col("count") < least), "pair")
    return documents.groupBy("block").cogroup(rare.groupBy("block")).applyInArrow(judge_rare, ALIGNED)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document under a byte-level and a piece vocabulary; the variable TOKENIZER_DIR names their folder."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
