"""Each operator against a brute-force version, on small made-up texts with odd rows among them."""

import gzip
import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.llm import blocks, decontamination, languages, quality, scoring, secrets, sharding, similar, substrings, warc

ODD = [None, "", " \n\t ", "one", "one two three", "é ü ñ", "x" * 5000, "The end.\n\nThe end.\nThe end."]


@pytest.fixture(scope="module")
def texts():
    """Random texts, exact and near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(60, 120))) for _ in range(30)]
    passage = " ".join(draw.choices(words, k=20))
    made += made[:5] + [f"{t} {passage}" for t in made[5:12]]
    for t in made[:8] * 4:
        near = t.split()
        for _ in range(draw.randint(1, 3)):
            near[draw.randrange(len(near))] = draw.choice(words)
        made.append(" ".join(near))
    return list(enumerate(made + ODD))


@pytest.fixture
def docs(spark, texts):
    # The extra columns bear names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, id string, block int")


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Several blocks even for a small table."""
    for module in (scoring, similar, substrings):
        monkeypatch.setattr(module, "block_count", lambda docs, block_bytes: blocks.block_count(docs, block_bytes=4000))


def words(text, lower=True):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts:
        w = words(text)
        sets[i] = {tuple(w[j : j + 4]) for j in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.id: (r.n_shingles, r.component_id) for r in similar.near_copies(docs, 85, 4).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 15


def test_large_groups_are_compared_in_chunks(docs, monkeypatch):
    whole = {r.id: r.component_id for r in similar.near_copies(docs, 85, 4).collect()}
    for size in (2, 5):
        monkeypatch.setattr(similar, "CHUNK", size)
        assert {r.id: r.component_id for r in similar.near_copies(docs, 85, 4).collect()} == whole


def test_large_group_of_several_clusters(spark, monkeypatch):
    """Documents of one group, some of which have near copies in it but aren't linked with its first one."""
    monkeypatch.setattr(similar, "CHUNK", 3)
    shared, rows = [f"s{i}" for i in range(8)], []
    for i in range(36):
        own = [f"c{i % 4}w{j}" for j in range(60)]
        own[59 - i // 4] = f"x{i}"
        rows.append((i, " ".join(shared + own)))
    found = similar.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 80, 4)
    assert {r.id: r.component_id for r in found.collect()} == {i: i % 4 for i in range(36)}


def test_scores(docs, texts):
    tokens = {i: [*words(t), None] for i, t in texts}
    trained = [t for i, t in tokens.items() if i % 3]
    count, pairs = Counter(w for t in trained for w in t), Counter((a, b) for t in trained for a, b in zip(["start", *t], t, strict=False))
    count["start"] = len(trained)
    n, v, trust = sum(map(len, trained)), len(count) - 1, scoring.TRUST
    for row in scoring.score_texts(docs, F.col("doc_id") % 3 == 0).collect():
        t = tokens[row.id]
        single = [(count[w] + 0.1) / (n + 0.1 * (v + 1)) for w in t]
        whole = [(pairs[a, b] + trust * p) / (count[a] + trust) for a, b, p in zip(["start", *t], t, single, strict=False)]
        assert row.base_score == pytest.approx(sum(map(math.log10, single)))
        assert row.score == pytest.approx(sum(map(math.log10, whole)))
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(t), n, sum(count[w] > 0 for w in t))


def test_repeated_passages(docs, texts):
    first = {}
    for i, text in texts:
        w = words(text, lower=False)
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    for row in substrings.remove_repeats(docs).collect():
        w = words(dict(texts)[row.id], lower=False)
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < row.id for k in range(j, j + 13)}
        assert row.kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert {k for s in row.spans for k in range(s.start, s.start + s.words)} == gone


def test_repeated_spans_are_paths_without_branches(docs, texts):
    """Against a graph built from all texts at once."""
    runs, first, before, after = {}, {}, {}, {}
    for i, text in texts:
        w = words(text, lower=False)
        runs[i] = [tuple(w[j : j + 13]) for j in range(len(w) - 12)]
        for a, b in zip([None, *runs[i]], [*runs[i], None], strict=True):
            after.setdefault(a, set()).add(b)
            before.setdefault(b, set()).add(a)
        for run in runs[i]:
            first.setdefault(run, i)
    branches = 0
    for row in substrings.remove_repeats(docs).collect():
        paths = []
        for j, run in enumerate(runs[row.id]):
            if first[run] == row.id:
                continue
            last = runs[row.id][j - 1] if j else None
            if paths and sum(paths[-1]) == j + 12 and len(after[last]) == len(before[run]) == 1:
                paths[-1][1] += 1
            else:
                branches += bool(paths) and sum(paths[-1]) == j + 12
                paths.append([j, 13])
        assert [[s.start, s.words] for s in row.spans] == paths
    assert branches > 10


def test_number_of_arrays_exchanged():
    for size, most in ((10**9, 10**5), (10**12, 10**7)):
        count = blocks.blocks_for(size)
        assert count << blocks.Ranges(count).bits < most
    assert blocks.blocks_for(0) == 1


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert similar.near_copies(none).count() == substrings.remove_repeats(none).count() == 0
    assert scoring.score_texts(none, F.lit(False)).count() == 0
    assert languages.identify(none, languages.learn_languages(none.withColumn("lang", F.lit("en")))).count() == 0
    assert decontamination.leaks(none, none, item_column="doc_id").count() == 0


def test_new_shard_only_takes_rows_into_itself(spark):
    rows = spark.range(4000).select("id", sharding.shard_of(F.col("id"), sharding.even_tree(8)).alias("a"), sharding.shard_of(F.col("id"), sharding.even_tree(9)).alias("b"))
    assert {r.b for r in rows.where("a <> b").collect()} == {8}
    sizes = [r["count"] for r in rows.groupBy("a").count().collect()]
    assert len(sizes) == 8 and min(sizes) > 400


def test_shards_fill_whole_regions(spark, tmp_path):
    spark.createDataFrame([(i, "a b") for i in range(500)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for shards in (4, 12):
        moved = sharding.document_shards(spark, str(tmp_path), shards).where("shard <> grown_shard")
        assert {r.grown_shard for r in moved.collect()} == {shards}
    with pytest.raises(ValueError, match="multiple of 4"):
        sharding.document_shards(spark, str(tmp_path), 9)


def test_changed_weight_moves_rows_to_or_from_its_subtree(spark):
    tree = sharding.even_tree(8)
    tree["region0"]["rack0"][1] = 3.0
    before, after = (sharding.shard_of(F.col("id"), t).alias(n) for t, n in ((sharding.even_tree(8), "a"), (tree, "b")))
    assert spark.range(4000).select(before, after).where("a <> b and a > 3 and b > 3").count() == 0


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(None, 0)] * 3 + [(i // 2, i % 3) for i in range(50)], "id long, shard int")
    for shard, slots in itertools.groupby(sorted((r.shard, r.slot) for r in sharding.with_slots(rows, "shard", ["id"], 4).collect()), lambda r: r[0]):
        assert [s for _, s in slots] == list(range(sum(1 for r in rows.collect() if r.shard == shard)))


def test_text_counts(docs, texts, spark):
    extra = [(900, "a b c d e a b c d e a b"), (901, "same line\nsame line\n\n x|y #\nsame line")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    for row in quality.text_counts(docs).collect():
        text = row.text or ""
        w = [x.decode() for x in words(text, lower=False)]
        starts = {}
        for j in range(len(w) - 4):
            starts.setdefault(tuple(w[j : j + 5]), []).append(j)
        covered = {k for at in starts.values() if len(at) > 1 for j in at for k in range(j, j + 5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_secrets(spark):
    # All credentials here are made up for the test.
    random_key = "q7Zp0VxK9rT2mWcY4LhB8sDn"
    rows = [
        (1, f'é password = "hunter22xyz" and token: ab then {"0a1b2c3d" * 4}'),
        (2, f"AKIA{'B7' * 9} key {random_key} thisisanordinaryidentifiername"),
        (3, None),
    ]
    located = secrets.fixed_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    draw = random.Random(3)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    samples = [("".join(draw.choices(signs, k=30)), True) for _ in range(300)]
    samples += [("".join(draw.choices(["this", "ordinary", "name", "is", "an", "identifier", "of"], k=5)), False) for _ in range(300)]
    found = secrets.find_secrets(located, secrets.learn_randomness(spark.createDataFrame(samples, "value string, secret boolean")))
    spans = {r.doc_id: [r.text[s.start : s.end] for s in r.secrets] for r in found.collect()}
    assert spans == {1: ['password = "hunter22xyz', "0a1b2c3d" * 4], 2: [f"AKIA{'B7' * 9}", random_key], 3: []}
    clean = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert clean == {1: 'é [SECRET]" and token: ab then [SECRET]', 2: "[SECRET] key [SECRET] thisisanordinaryidentifiername", 3: ""}


def test_random_keys_standing_alone_in_documents(spark, tmp_path):
    # The keys and texts here are made up for the test.
    keys = ["q7Zp0VxK9rT2mWcY4LhB8sDn", "ghp_Xk29LmQ4vTz8RbN1cYw7HsJd5GfP0aEu3iVo", "mX3+Tq/9vKcR1bZs7YpLw0/NdGh4JuE2aFo8iQ==", "K5XW6ZTBOJ2HI3DPNZ2GK43U"]
    ordinary = ["thisisanordinaryidentifiername", "-" * 30, "=" * 30, "X" * 30, "local/share/ordinary-names/of_the_thing"]
    plain = "The name of this ordinary thing is an identifier and all the others are local ones that we share"
    rows = [(i, f"{plain} {text} after") for i, text in enumerate(keys + ordinary)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.spans for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    at = len(plain) + 1
    assert found == {i: f"random:{at}:{at + len(keys[i])}" if i < len(keys) else "" for i, _ in rows}


def test_languages_on_held_out_documents(spark, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    known = found.join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id")
    assert known.where("lang = lang_pred").count() > 0.97 * known.count()


def test_text_without_letters_has_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (3, None, "en"), (4, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in languages.identify(docs, languages.learn_languages(docs)).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und"}


def test_codewords_differ_in_many_bits():
    for n in (4, 12):
        code = languages.codewords(n)
        assert min((a != b).sum() for a, b in itertools.combinations(code, 2)) >= code.shape[1] // 4 + 1


def test_exact_and_edited_benchmark_passages(spark, texts):
    items = [(i, text) for i, text in texts[:6]]
    edited = items[1][1].split()
    edited[4:5], edited[11] = [], "changed"
    docs = [(1, f"before {items[0][1].upper()}! after"), (2, "x y z " + " ".join(edited)), (3, "nothing to see here"), (4, None)]
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc, r.item): r.similarity == 1 for r in found.collect()} == {(1, 0): True, (2, 1): False}


def test_edited_benchmark_passage_beside_an_exact_copy(spark):
    item = [f"w{i}" for i in range(38)]
    edited = ["changed" if i % 4 == 3 else word for i, word in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited))], "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert {r.doc: r.similarity for r in found.collect()} == {1: 1, 2: pytest.approx((2 * 29 - 9) / 76)}


def test_phrase_of_all_items_brings_no_passages(spark):
    phrase = "which of the following statements about this text is the most accurate one".split()
    own = [[f"{chr(97 + i)}{k}" for k in range(25)] for i in range(20)]
    seeds = [(i, " ".join(words[k : k + 3])) for i in range(20) for words in [phrase + own[i]] for k in range(len(words) - 2)]
    kept = decontamination.rare_seeds(spark.createDataFrame(seeds, "item long, seed string")).collect()
    shared = {" ".join(phrase[k : k + 3]) for k in range(len(phrase) - 2)}
    assert not shared & {r.seed for r in kept}
    assert len(kept) > 20 * 20


@pytest.mark.parametrize("changed", [0.1, 0.2, 0.3])
def test_recall_of_edited_copies_beside_exact_ones(spark, changed):
    """Of the copies that align well enough, at least nine in ten are found, though every item begins alike."""
    rng = random.Random(changed)
    items = [[*"please choose the best answer to".split(), *(f"w{rng.randrange(3000)}" for _ in range(40))] for _ in range(60)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        for copy in range(4):
            words = [f"x{rng.randrange(3000)}" if copy and rng.random() < changed else word for word in item]
            keys = [np.array([zlib.crc32(w.encode()) for w in x]) for x in (words, item)]
            if decontamination.align(keys[:1], keys[1:])[0][0] >= len(item):
                expected.add((len(docs), i))
            docs.append((len(docs), " ".join(["before"] * 9 + words + ["after"] * 9)))
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(map(" ".join, items))), "item_id long, text string"))
    found = {(r.doc, r.item) for r in found.collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected) and len(expected) > 100


def test_archive_derivatives(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n<script>no</script><p>Caf&eacute; <b>now</b><p>two<!-- > -->"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://a.test/\r\nWARC-Payload-Digest: sha1:ABC\r\n\r\n" + http
    rows = [(bytearray(record),), (None,), (bytearray(b"junk"),), (bytearray(record.replace(b"response", b"request")),)]
    made = warc.derivatives(spark.createDataFrame(rows, "record binary"))
    found = {r.record_type: r for r in made.where("problem is null").collect()}
    assert found["conversion"].content == "Café now\ntwo" and found["metadata"].headers["x-a"] == "1"
    assert {(r.refers_to, r.source_digest, r.target_uri) for r in found.values()} == {("<urn:a>", "sha1:ABC", "http://a.test/")}
    assert found["conversion"].block_digest == warc.digest("Café now\ntwo".encode())
    assert made.where("problem is not null").count() == 1
    written = warc.warc_record(made.where("record_type = 'conversion'")).first().record
    assert b"WARC-Refers-To: <urn:a>\r\n" in written and written.endswith("\r\n\r\nCafé now\ntwo\r\n\r\n".encode())


def test_compressed_response_with_its_record_end(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(b"<p>text")
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http)
    found = {r.record_type: r for r in warc.derivatives(spark.createDataFrame([(bytearray(record),)], "record binary")).collect()}
    assert found["metadata"].problem is None and found["conversion"].content == "text"
    assert found["metadata"].source_digest == warc.digest(http)


@pytest.mark.parametrize(
    ("headers", "body", "text", "problem"),
    [
        ("Content-Type: image/png", b"\x89PNG\r\n\x1a\n<p>", None, None),
        ("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02\x80", None, "unreadable body: unknown encoding br"),
        ("Content-Type: text/plain", b"if a <b then c = d\n  e", "if a <b then c = d\n  e", None),
        ("Content-Type: text/plain; charset=latin-1", b"caf\xe9", "café", None),
        ("X-Other: 1", b"<p>one<p>two", "one\ntwo", None),
        ("Content-Encoding: deflate, gzip", gzip.compress(zlib.compress(b"<b>one")), "one", None),
    ],
)
def test_bodies_of_other_kinds(spark, headers, body, text, problem):
    record = b"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\n" + headers.encode() + b"\r\n\r\n" + body
    found = {r.record_type: r for r in warc.derivatives(spark.createDataFrame([(bytearray(record),)], "record binary")).collect()}
    assert found["metadata"].problem == problem
    assert (found["conversion"].content if text else found.get("conversion")) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>no</title><meta name=a><script>'<body>'</script><body>one<p>two", "one\ntwo"),
        ("<head><title>no</title>\n<p>one<p>two", "one\ntwo"),
        ("<head><title>no</title></head>one", "one"),
        ("one <svg width='1'/> two <svg><title>no</title></svg> three", "one two three"),
        ("one <template> two <noscript> three", "one two three"),
    ],
)
def test_page_with_elements_left_open(page, text):
    assert warc.page_text(page) == text
