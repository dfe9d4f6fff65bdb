"""Token alignment against a plain version that walks over offsets and counts pairs in dictionaries."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from casework.llm.alignment import ByteTokens, PieceTokens, align_tokens

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    "  Zwei  Leerzeichen,\tTabs\nund Zeilen\r\n",
    "naïve café – 東京タワー 🙂🙃 ﬁn",
    "a sign ▁ that pieces read as a space",
    "<|endoftext|> and <s> are plain text </s> here <0x41>",
    "",
    None,
    "x",
    "unbroken" * 500,
    "zero\x00byte",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"


def plain(texts, paths):
    vocabularies = ByteTokens(paths[0]), PieceTokens(paths[1])
    documents, count = [], Counter()
    for text in texts:
        sides = []
        for vocabulary in vocabularies:
            ids, at, found = vocabulary.encode([text or ""])[0] if text else [], 0, []
            for i in ids:
                found.append((i, at, at + len(vocabulary.spell([i]))))
                at = found[-1][2]
            sides.append(found)
        spelled = [b"".join(v.spell([i]).tobytes() for i, _, _ in side) for v, side in zip(vocabularies, sides, strict=True)]
        if not text or any(x != b" " + text.encode() for x in spelled):
            sides = [[], []]
        a, b = sides
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in sides))
            start = cut
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        documents.append((len(a), len(b), groups, links))
        count.update(set(links))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    rows = []
    for n_a, n_b, groups, links in documents:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((n_a, n_b, len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), digest))
    return rows


@pytest.mark.parametrize(("block_bytes", "common_pairs"), [(1, 1 << 20), (200, 1 << 20), (8 << 20, 1 << 20), (200, 1), (200, 100), (8 << 20, 100)])
def test_equals_plain_version(spark, paths, block_bytes, common_pairs):
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(docs, *paths, block_bytes=block_bytes, common_pairs=common_pairs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(TEXTS, paths)


def test_byte_tokens_equal_those_of_the_full_tokenizer(paths):
    tokenizer = Tokenizer.from_file(paths[0].replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    texts = [x or "" for x in TEXTS] + [" " * 100_000 + "x", "\n \t" * 1000]
    assert ByteTokens(paths[0]).encode(texts) == [tokenizer.encode(" " + x, add_special_tokens=False).ids for x in texts]


def test_texts_that_a_vocabulary_cannot_spell_have_no_tokens(spark, paths):
    docs = spark.createDataFrame([(1, "a ▁ sign"), (2, None), (2, None), (None, "word")], "doc_id long, text string")
    rows = sorted(map(tuple, align_tokens(docs, *paths).collect()), key=str)
    assert [x[1:] for x in rows[:3]] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert rows[3][0] is None and rows[3][1] == 1


def shuffled_bytes(plan):
    """Bytes of rows that the exchanges of a plan wrote, which ran without adaptive execution."""
    own = plan.metrics().get("dataSize").get().value() if plan.nodeName() == "Exchange" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_common_pairs_are_not_shuffled_with_their_documents(spark, paths):
    text = " ".join(map(str, range(1000)))
    docs = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        aligned = align_tokens(docs, *paths)
        assert len(aligned.collect()) == 50
        assert 0 < shuffled_bytes(aligned._jdf.queryExecution().executedPlan()) < 50 * 1000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_repeated_and_missing_ids_keep_their_rows(spark, paths):
    rows = [(7, "one text"), (7, "one text"), (7, "another text"), (None, "one text"), (None, None)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *paths, common_pairs=2).collect()
    expected = [(i, *row) for (i, _), row in zip(rows, plain([x for _, x in rows], paths), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark, paths):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []
