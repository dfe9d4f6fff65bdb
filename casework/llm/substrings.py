"""Remove passages that an earlier document already has.

Runs of k words are the edges of a de Bruijn graph.  An edge that occurs in
several documents is a repeat.  Where an edge is always followed by the same
edge, and that one always preceded by the first, nothing branches off between
them, and they belong to one path.  Every text that has one edge of a path runs
through all of it, so a path is known by the place where its first edge occurs
first, and compacting it takes no more joins than looking up its edges.

The graph is never held in one place.  Documents are dealt, in the order of
their ids, into blocks (see :mod:`casework.llm.blocks`).  First every block
learns which of its edges occur in other blocks too.  Only those are asked for
again, now by a second, independent key, with their place and the words before
and after them.  Joined with the answers (the first place of each edge, and
whether one edge only leads to it and from it), a block compacts its repeated
edges into paths.  A path counts as a repeated span only as far as its edges'
first places follow each other too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.blocks import ASKED, BLOCK_BYTES, Ranges, answer, answers, ask, block_count, in_order, total
from casework.llm.words import Words, find_words, mix, ngrams
from casework.sources.tables import read_table

WINDOW = 13
_OTHER = np.uint64(0xA0761D6478BD642F)
_NONE = np.iinfo(np.int64).max

CLEANED = "id long, n_words long, n_removed long, kept string, spans array<struct<start:long,words:long,source_block:int,source_word:long>>"


def _only(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, the one that all of its group have, or 0 if they differ."""
    low, high = np.full(group.max(initial=-1) + 1, np.iinfo(np.uint64).max, np.uint64), np.zeros(group.max(initial=-1) + 1, np.uint64)
    np.minimum.at(low, group, values)
    np.maximum.at(high, group, values)
    return np.where(low == high, low, np.uint64(0))[group]


def _resolve(group: np.ndarray, asked: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Answer each edge with its first place plus one (0 if that is in the asking block) and two bits.

    The bits say whether a single edge leads to it, and whether a single one follows it.
    """
    place = blocks.astype(np.uint64) << np.uint64(32) | asked >> np.uint64(32)
    first = np.full(group.max() + 1, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(first, group, place)
    found = first[group]
    found = np.where(found >> np.uint64(32) < blocks, found + np.uint64(1), np.uint64(0))
    before, after = (_only(group, asked >> np.uint64(shift) & np.uint64(0xFFFF)) > 0 for shift in (16, 0))
    return found << np.uint64(2) | before.astype(np.uint64) << np.uint64(1) | after.astype(np.uint64)


class _Edges:
    """The runs of k words of a block, whose texts are in the order of their ids."""

    def __init__(self, table: pa.Table, k: int):
        self.table = table.sort_by("id")  # nulls last
        self.ids = self.table["id"].fill_null(_NONE).to_numpy()
        self.words = find_words(self.table["text"])
        self.key, self.at = ngrams(self.words, k)
        self.k = k

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """The words before and after each edge as numbers from 2 to 65,535; 1 where the text begins or ends."""
        words, text = self.words, self.words.text[self.at]
        tag = np.append(words.key % np.uint64(65534) + np.uint64(2), np.uint64(1))
        before = np.where(self.at > words.first[text], tag[self.at - 1], np.uint64(1))
        return before, np.where(self.at + self.k < words.first[text + 1], tag[self.at + self.k], np.uint64(1))

    def shared(self, answered: np.ndarray, ranges: Ranges) -> np.ndarray:
        """Which edges occur in several blocks."""
        return answered[np.unique(ranges.short(self.key), return_inverse=True)[1]] > 1 if len(self.key) else np.zeros(0, bool)


def _keep(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    text, start, end = words.text[kept], words.start[kept], words.end[kept]
    spaced = np.zeros(len(text), bool)
    spaced[:-1] = text[1:] == text[:-1]
    data = words.data.copy()
    data[end[spaced]] = 32
    change = np.zeros(len(data) + 2, np.int8)
    change[start] += 1
    np.add.at(change, end + spaced, -1)
    taken = data[np.cumsum(change[: len(data)], dtype=np.int8) > 0]
    sizes = np.bincount(text, end - start + spaced, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(taken)]).cast(pa.string())


def remove_repeats(
    docs: DataFrame,
    k: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by ``k`` consecutive words that a document with a smaller id has too.

    Returns id, n_words, n_removed, kept (the remaining words, joined by single spaces) and spans:
    the repeated paths that the text runs through, each with its first word, its length and the place
    of its source (block and word in it).  Neighbouring paths overlap by up to ``k - 1`` words.
    Repeats within one document stay.  Documents with equal ids don't clean each other, and those with
    a null id count as last.  A null text has no words; texts with fewer than ``k`` words stay whole.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    blocks = block_count(docs, block_bytes=block_bytes)
    dealt = in_order(docs, blocks, "id")
    rough, exact = Ranges(blocks, 4), Ranges(blocks, 8)

    def question(table: pa.Table) -> pa.Table:
        keys = np.unique(rough.short(_Edges(table, k).key))
        return ask(table["block"][0].as_py(), keys, np.ones(len(keys), int), rough)

    def places(table: pa.Table, answered: pa.Table) -> pa.Table:
        edges = _Edges(table, k)
        shared = edges.shared(answer(answered), rough)
        keys, first, which = np.unique(mix(edges.key[shared] ^ _OTHER), return_index=True, return_inverse=True)
        before, after = (_only(which, x[shared])[first] for x in edges.neighbours())
        place = edges.at[shared][first].astype(np.uint64) << np.uint64(32)
        return ask(table["block"][0].as_py(), keys, place | before << np.uint64(16) | after, exact, "<u8")

    def clean(table: pa.Table, answered: pa.Table) -> pa.Table:
        edges, rounds = _Edges(table, k), answered["part"].to_numpy()
        words, block = edges.words, table["block"][0].as_py()
        shared = edges.shared(answer(answered.filter(pa.array(rounds >= 0))), rough)
        # The source of an edge: its first place in the block, unless an earlier block has it.
        first, which = np.unique(edges.key, return_index=True, return_inverse=True)[1:]
        source = edges.at[first][which]
        earlier = edges.ids[words.text[source]] < edges.ids[words.text[edges.at]]
        place = np.where(earlier, np.int64(block) << 32 | source, -1)
        one_before, one_after = (_only(which, x) > 0 for x in edges.neighbours())
        if shared.any():
            found = answer(answered.filter(pa.array(rounds < 0)).set_column(1, "part", pa.array(-1 - rounds[rounds < 0])), "<u8")
            found = found[np.unique(mix(edges.key[shared] ^ _OTHER), return_inverse=True)[1]].astype(np.int64)
            place[shared] = np.where(found >> 2 > 0, (found >> 2) - 1, place[shared])
            one_before[shared], one_after[shared] = found & 2 > 0, found & 1 > 0
        repeated = np.flatnonzero(place >= 0)
        at, place = edges.at[repeated], place[repeated]
        # A path goes on while nothing branches off and both the edge and its source move on by one word.
        begins = (np.diff(at, prepend=-9) != 1) | (np.diff(place, prepend=-9) != 1) | ~one_before[repeated]
        begins[1:] |= ~one_after[repeated][:-1]
        begins = np.flatnonzero(begins)
        text = words.text[at[begins]] if len(at) else at
        length = np.diff(np.append(begins, len(at))) + k - 1
        change = np.zeros(len(words.key) + 1, np.int64)
        change[at[begins]] += 1
        change[at[begins] + length] -= 1
        removed = np.cumsum(change[:-1]) > 0
        spans = pa.StructArray.from_arrays(
            [pa.array(at[begins] - words.first[text]), pa.array(length), pa.array((place[begins] >> 32).astype(np.int32)), pa.array(place[begins] & 0xFFFFFFFF)],
            ["start", "words", "source_block", "source_word"],
        )
        return pa.table(
            {
                "id": edges.table["id"],
                "n_words": words.counts,
                "n_removed": np.bincount(words.text, removed, table.num_rows).astype(np.int64),
                "kept": _keep(words, ~removed),
                "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(table.num_rows + 1)).astype(np.int32)), spans),
            }
        )

    by_block = dealt.groupBy("block")
    seen = answers(by_block.applyInArrow(question, ASKED), rough, total)
    asked = by_block.cogroup(seen.groupBy("block")).applyInArrow(places, ASKED)
    sources = answers(asked, exact, _resolve, "<u8", "<u8").withColumn("part", -1 - F.col("part"))
    return by_block.cogroup(seen.unionByName(sources).groupBy("block")).applyInArrow(clean, CLEANED)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 13-word passages that earlier documents have."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
