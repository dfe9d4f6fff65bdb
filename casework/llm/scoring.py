"""Score texts with a language model learned from the same corpus.

The model is a weighted backoff automaton over words.  Its states are the
contexts seen in training: the start of a text, each known word, and the empty
context.  An arc reads a word pair seen in training.  Where a state has no arc
for the next word, its failure arc leads to the empty context, which can read
any word.  The weights are log10 probabilities smoothed towards single words:

    p(w | h) = (c(h w) + trust * p(w)) / (c(h) + trust)
    p(w)     = (c(w) + 0.1) / (N + 0.1 * (V + 1))

c counts training tokens, N is their number, V the number of distinct ones;
the end of a text counts as a token.  Each p( | h) sums to one over the known
words and one unknown word.

No machine holds the whole automaton.  The corpus is dealt into blocks, each
block looks up the counts of its own words and pairs over all training texts
(see :mod:`casework.llm.blocks`), builds the part of the automaton that its
texts can reach, and reads them from left to right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.blocks import ASKED, BLOCK_BYTES, Ranges, answer, answers, any_block, ask, block_count, slices, total
from casework.llm.words import find_words, mix
from casework.sources.tables import read_table

#: How many times a context must have been seen before its own counts weigh as much as single-word counts.
TRUST = 16.0
_START, _END = np.uint64(1), np.uint64(2)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
#: Texts are read in stretches of so many tokens, all stretches of a block side by side.
_STRETCH = 256

SCORES = "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class _Tokens:
    """The tokens of a block's texts, each text closed by an end."""

    def __init__(self, texts: pa.ChunkedArray):
        words = find_words(texts, lower=True)
        texts_before = np.arange(len(words.first) - 1)
        self.first = words.first[:-1] + texts_before  # token at which each text starts
        self.last = words.first[1:] + texts_before
        self.text = np.repeat(texts_before, words.counts + 1)
        self.key = np.full(len(self.text), _END, np.uint64)
        inner = np.ones(len(self.text), bool)
        inner[self.last] = False
        self.key[inner] = words.key

    def pairs(self) -> np.ndarray:
        before = np.empty_like(self.key)
        before[1:] = self.key[:-1]
        before[self.first] = _START
        return mix(before * _PAIR + self.key)


def _training_size(docs: DataFrame, ranges: Ranges) -> tuple[int, int]:
    """Number of training tokens, and of distinct ones."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "text"):
                keys, counts = np.unique(ranges.short(_Tokens(part["text"]).key), return_counts=True)
                yield from ask(0, keys, counts, ranges).to_batches()

    def sizes(table: pa.Table) -> pa.Table:
        from casework.llm.blocks import unsqueeze

        keys = np.concatenate([ranges.unpack(x) for x in table["keys"].to_pylist()])
        tokens = sum(int(unsqueeze(x).sum(dtype=np.int64)) for x in table["counts"].to_pylist())
        return pa.table({"tokens": [tokens], "known": [len(np.unique(keys))]})

    found = docs.where(~F.col("held_out")).select("text").mapInArrow(distinct, ASKED)
    sums = found.groupBy("part").applyInArrow(sizes, "tokens long, known long").agg(F.sum("tokens"), F.sum("known")).first()
    return sums[0] or 0, sums[1] or 0


class _Automaton:
    """The states and arcs that one block's texts can reach."""

    def __init__(self, tokens: _Tokens, word: np.ndarray, pair: np.ndarray, count: np.ndarray, texts: int, size: tuple[int, int], trust: float):
        """word, pair: for each token, where count has its own count and that of the pair it ends."""
        n, v = size
        used, self.word = np.unique(word, return_inverse=True)
        self.width = len(used)
        self.seen = count[used].astype(float)
        root = (self.seen + 0.1) / (n + 0.1 * (v + 1))
        # state 0: the empty context, state 1: the start of a text, then one for each word
        self.after = np.where(self.seen > 0, np.arange(self.width) + 2, 0)
        context = np.concatenate(([0.0, texts], self.seen))
        self.failure = np.log10(trust / (context + trust))
        self.root = np.log10(root)
        pairs, at = np.unique(pair, return_index=True)
        state = np.where(np.isin(at, tokens.first), 1, self.after[self.word[at - 1]])
        known = (count[pairs] > 0) & (state > 0)
        state, reads, times = state[known], self.word[at[known]], count[pairs][known]
        arcs = state * self.width + reads
        order = np.argsort(arcs)
        self.arcs = np.append(arcs[order], np.iinfo(np.int64).max)
        self.weight = np.append(np.log10((times + trust * root[reads]) / (context[state] + trust))[order], 0.0)

    def read(self, tokens: _Tokens) -> np.ndarray:
        """The log10 probability of each text."""
        length = tokens.last - tokens.first + 1
        parts = -(-length // _STRETCH)
        text = np.repeat(np.arange(len(length)), parts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = tokens.first[text] + nth * _STRETCH
        length = np.minimum(_STRETCH, tokens.last[text] + 1 - at)
        order = np.argsort(-length, kind="stable")
        text, nth, at, length = text[order], nth[order], at[order], length[order]
        # A later stretch goes on in the state that the word before it leads to.
        state = np.where(nth > 0, self.after[self.word[at - 1]], 1)
        score = np.zeros(len(at))
        for step in range(length[0] if len(length) else 0):
            m = np.searchsorted(-length, -step)
            word = self.word[at[:m] + step]
            arc = state[:m] * self.width + word
            found = np.searchsorted(self.arcs, arc)
            score[:m] += np.where(self.arcs[found] == arc, self.weight[found], self.failure[state[:m]] + self.root[word])
            state[:m] = self.after[word]
        return np.bincount(text, score, len(tokens.first))


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    trust: float = TRUST,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every text with the model of those that aren't ``held_out``.

    Returns id, held_out, n_tokens, n_known (tokens seen in training), base_score (single words
    only), score (the automaton's) and train_tokens.  A null or empty text is one end token.  Rows
    whose ``held_out`` is null belong to training.  Repeated rows count, and are scored, each time.
    Letters A to Z are lower-cased; other columns of ``docs`` are ignored.
    """
    docs = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    blocks = block_count(docs, block_bytes=block_bytes)
    ranges = Ranges(blocks)
    size = _training_size(docs, ranges)
    texts_trained = docs.where(~F.col("held_out")).count()
    dealt = docs.withColumn("block", any_block(blocks, "id", "text"))

    def keys(table: pa.Table) -> tuple[_Tokens, np.ndarray, np.ndarray]:
        tokens = _Tokens(table["text"])
        return tokens, *np.unique(ranges.short(np.concatenate((tokens.key, tokens.pairs()))), return_inverse=True)

    def question(table: pa.Table) -> pa.Table:
        tokens, known, which = keys(table)
        trained = ~table["held_out"].to_numpy()[tokens.text]
        return ask(table["block"][0].as_py(), known, np.bincount(which, np.tile(trained, 2), len(known)), ranges)

    def scored(table: pa.Table, answered: pa.Table) -> pa.Table:
        tokens, _, which = keys(table)
        count, half = answer(answered, "<u8").astype(np.int64), len(tokens.key)
        model = _Automaton(tokens, which[:half], which[half:], count, texts_trained, size, trust)
        n, per_text = table.num_rows, tokens.text
        return pa.table(
            {
                "id": table["id"],
                "held_out": table["held_out"],
                "n_tokens": np.bincount(per_text, minlength=n),
                "n_known": np.bincount(per_text, model.seen[model.word] > 0, n).astype(np.int64),
                "base_score": np.bincount(per_text, model.root[model.word], n),
                "score": model.read(tokens),
            }
        )

    answered = answers(dealt.groupBy("block").applyInArrow(question, ASKED), ranges, total, "<u8")
    out = dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(scored, SCORES)
    return out.withColumn("train_tokens", F.lit(size[0]).cast("long"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, given the nine tenths of the documents that the model learns from."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs, held_out).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
