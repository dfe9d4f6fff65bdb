"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Two first-order Markov models of characters are learned from labelled strings.
Secrets are what the patterns find and random strings over the usual key
alphabets; ordinary strings are long words, identifiers and paths made of the
texts' own words, and characters repeated as in rules and fillers.  A long run of
key characters whose mean log-likelihood ratio between the two passes a fixed
threshold is a secret too, whatever stands around it.

All of it is DataFrame expressions.  A text's matches are located without a
Python function: the pieces between matches and the matches themselves add up
to their positions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.tables import read_table

#: Each kind's pattern, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Runs that the models look at.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
#: Least mean log-likelihood ratio per character of a run that counts as random.
THRESHOLD = 0.5

#: How often a character must have been seen before what follows it weighs as much as single characters do.
_TRUST = 20.0
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _located(docs: DataFrame, text: str, name: str, pattern: str, group: int, least: int, kind: int) -> DataFrame:
    """Add the spans of a pattern's matches (column ``name``) and the strings in them (``name``_found)."""
    pattern = F.lit(pattern)
    has = F.regexp_like(F.col(text), pattern)
    docs = docs.withColumn("matches", F.when(has, F.regexp_extract_all(text, pattern, F.lit(0))))
    docs = docs.withColumn("pieces", F.when(F.col("matches").isNotNull(), F.split(text, pattern, -1)))
    docs = docs.withColumn("values", F.when(F.col("matches").isNotNull(), F.regexp_extract_all(text, pattern, F.lit(group))))
    spans = F.expr(
        f"""aggregate(
            transform(matches, (m, i) -> named_struct('gap', length(pieces[i]), 'size', length(m), 'whole', length(values[i]) >= {least})),
            named_struct('at', 0, 'spans', cast(array() as {_SPAN})),
            (a, m) -> named_struct(
                'at', a.at + m.gap + m.size,
                'spans', if(m.whole, concat(a.spans, array(named_struct('start', a.at + m.gap, 'kind', {kind}, 'end', a.at + m.gap + m.size))), a.spans)
            ),
            a -> a.spans)"""
    )
    nothing = F.expr(f"cast(array() as {_SPAN})")
    found = F.filter("values", lambda v: F.length(v) >= least)
    docs = docs.withColumn(name, F.coalesce(spans, nothing)).withColumn(f"{name}_found", F.coalesce(found, F.array().cast("array<string>")))
    return docs.drop("matches", "pieces", "values")


def _steps(value: Column) -> Column:
    """The pairs of neighbouring characters of a string, numbered."""
    place = np.full(128, len(_SYMBOLS), np.int64)
    place[[ord(c) for c in _SYMBOLS]] = np.arange(len(_SYMBOLS))
    width, places = len(_SYMBOLS) + 1, F.lit(place)
    return F.transform(
        F.sequence(F.lit(1), F.length(value) - 1),
        lambda i: F.get(places, F.ascii(F.substring(value, i, F.lit(1)))) * width + F.get(places, F.ascii(F.substring(value, i + 1, F.lit(1)))),
    )


def learn_randomness(samples: DataFrame) -> np.ndarray:
    """Log ratio of each character pair between secret and ordinary strings.

    ``samples`` has value and secret (boolean).  Values with fewer than two characters teach nothing.
    """
    width = len(_SYMBOLS) + 1
    steps = samples.where(F.length("value") > 1).select("secret", F.explode(_steps(F.col("value"))).alias("step"))
    counts = np.zeros((2, width * width))
    for row in steps.groupBy("secret", "step").count().collect():
        counts[int(row["secret"]), row["step"]] = row["count"]
    counts = counts.reshape(2, width, width)
    # What rarely follows a character is judged by how common it is at all.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    single /= single.sum(axis=2, keepdims=True)
    share = np.log((counts + _TRUST * single) / (counts.sum(axis=2, keepdims=True) + _TRUST))
    return (share[1] - share[0]).ravel()


def fixed_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the spans of each of PATTERNS, and the runs that the models look at; a null text is empty.

    Columns of ``docs`` that are named like an added one (see PATTERNS) or ``run``, ``matches``, ``pieces``
    or ``values`` are replaced: pack what must stay into a struct.
    """
    docs = docs.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    for kind, (name, (pattern, group, least)) in enumerate(PATTERNS.items()):
        docs = _located(docs, text, name, pattern, group, least, kind)
    return _located(docs, text, "run", RUN, 0, 0, len(PATTERNS))


def _keys(seed: Column) -> Column:
    """Random strings that follow from a string, one for each of the usual key alphabets."""
    base64 = F.base64(F.unhex(F.sha2(seed, 256)))
    base62, base32 = (F.regexp_replace(base64, others, "") for others in ("[+/=]", "[^A-Z2-7]"))
    return F.array(F.sha2(seed, 224), base32, base62, base64, F.translate(base64, "+/=", "-_"))


def _ordinary(text: Column) -> Column:
    """Two strings that are no secrets: the text's first words and some numbers joined as in identifiers and paths, and a filler."""
    words = F.regexp_extract_all(F.substring(text, 1, 100), F.lit(r"\b[A-Za-z][a-z]+\b"), F.lit(0))
    way = F.pmod(F.hash(words), F.lit(12 * len(_SYMBOLS)))
    numbered = F.transform(words, lambda w, i: F.when(i % 3 == 2, F.array(w, F.pmod(F.hash(w), F.lit(9973)).cast("string"))).otherwise(F.array(w)))
    parts = F.flatten(numbered)
    cased = F.when(way % 3 == 0, F.transform(parts, F.lower)).when(way % 3 == 1, F.transform(parts, F.initcap)).otherwise(F.transform(parts, F.upper))
    sign = F.get(F.array(*map(F.lit, ["", "_", "-", "/"])), F.floor(way / 3).cast("int") % 4)
    filler = F.repeat(F.substring(F.lit(_SYMBOLS), F.floor(way / 12).cast("int") + 1, F.lit(1)), F.lit(40))
    return F.when(F.size(words) > 0, F.array(F.call_function("array_join", cased, sign), filler)).otherwise(F.array().cast("array<string>"))


def labelled_strings(located: DataFrame, text: str = "text") -> DataFrame:
    """Strings to learn from, secret or ordinary, from the output of :func:`fixed_secrets`.

    However many secrets of one kind the texts hold, each brings a random string of every alphabet.
    """
    found = F.concat(*(f"{name}_found" for name in PATTERNS))
    word = F.filter("run_found", lambda v: F.regexp_like(v, F.lit("^[A-Za-z][a-z_-]+$")))
    secret = F.concat(found, F.flatten(F.transform(found, _keys)))
    ordinary = F.concat(word, _ordinary(F.col(text)))

    def labelled(values: Column, is_secret: bool) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(is_secret).alias("secret")))

    own = located.select(F.inline(F.concat(labelled(secret, True), labelled(ordinary, False))))
    keys = located.sparkSession.range(2000).select(F.explode(_keys(F.col("id").cast("string"))).alias("value"), F.lit(True).alias("secret"))
    signs = located.sparkSession.range(1).select(F.explode(F.split(F.lit(_SYMBOLS), "")).alias("sign"))
    return own.unionAll(keys).unionAll(signs.select(F.repeat("sign", F.lit(40)).alias("value"), F.lit(False).alias("secret")))


def find_secrets(located: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Turn the output of :func:`fixed_secrets` into ``secrets``: all spans with kind, start and end, by start.

    Positions count code points, the end is exclusive.  Random-looking runs (kind ``random``) that
    overlap a fixed pattern's span are left out; the fixed patterns' spans always stay.
    """
    weights = F.lit(ratios)
    fixed = F.array_sort(F.concat(*PATTERNS))
    located = located.withColumn("fixed", fixed)
    free = F.filter(
        F.arrays_zip(F.col("run").alias("span"), F.col("run_found").alias("value")),
        lambda r: ~F.exists("fixed", lambda f: (f["start"] < r["span"]["end"]) & (r["span"]["start"] < f["end"])),
    )
    located = located.withColumn("free", free)

    def ratio(value: Column) -> Column:
        return F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(weights, step.cast("int")))

    random = F.filter("free", lambda r: ratio(r["value"]) >= THRESHOLD * (F.length(r["value"]) - 1))
    located = located.withColumn("secrets", F.array_sort(F.concat("fixed", F.transform(random, lambda r: r["span"]))))
    return located.drop("free", "run", "run_found", *(f"{name}_found" for name in PATTERNS))


def redact(found: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of each span of :func:`find_secrets`; overlapping spans share one."""
    pieces = F.expr(
        f"""aggregate(secrets, named_struct('done', 0, 'out', ''),
            (a, s) -> named_struct(
                'done', greatest(a.done, s.end),
                'out', concat(a.out, if(s.start >= a.done, concat(substring({text}, a.done + 1, s.start - a.done), '{mark}'), ''))),
            a -> concat(a.out, substring({text}, a.done + 1)))"""
    )
    return found.withColumn(text, F.when(F.size("secrets") > 0, pieces).otherwise(F.col(text)))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document; the models learn from the documents' own strings and from random keys."""
    located = fixed_secrets(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    found = find_secrets(located, learn_randomness(labelled_strings(located)))
    return found.select(
        "doc_id",
        *(F.size(name).cast("long").alias(f"n_{name}") for name in PATTERNS),
        F.sha2(spans_text(F.col("fixed")), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )
