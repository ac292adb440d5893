"""Find credentials in texts.

Patterns find assignments to telling names, access keys and long hexadecimal
strings. Other strings are judged by two first-order Markov models over
characters, one of random strings and one of ordinary identifiers: the mean
log-likelihood ratio of a string's character pairs tells which it resembles.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.llm import expressions as X
from arborcast.sources.tables import read_table

ASSIGNMENT = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEXADECIMAL = r"[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

KINDS = ("assign", "access", "hex", "random")

# The symbols of the models; every other character is the symbol 0.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
STATES = len(SYMBOLS) + 1

# What is known of characters in general weighs as much as this many pairs.
PRIOR_PAIRS = 5.0

# A string is reported when its mean log-likelihood ratio per pair reaches this.
MIN_RATIO = 0.5


def symbol_pairs(token: Column) -> Column:
    """The codes of a string's neighbouring characters, one per pair."""
    return X.let(F.transform(F.split(token, ""), lambda c: F.instr(F.lit(SYMBOLS), c)), lambda s: F.transform(
        F.sequence(F.lit(0), F.size(s) - 2), lambda i: F.get(s, i) * STATES + F.get(s, i + 1)))


def train_ratios(samples: DataFrame, token: str = "token", random: str = "random") -> list[float]:
    """Log-likelihood ratio of every character pair, from labelled strings.

    ``random`` tells random strings from ordinary ones. A character after which
    little was seen is followed as characters are in general. The result has one value
    per pair of symbols, whatever the number of samples. Strings under two
    characters and rows with a null are passed over.
    """
    pairs = (samples.filter(F.length(token) >= 2).filter(F.col(random).isNotNull())
             .select(F.col(random).alias("random"), F.explode(symbol_pairs(F.col(token))).alias("pair")))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.groupBy("random", "pair").agg(
        F.count(F.lit(1)).alias("n")).collect()}

    firsts, seconds = Counter(), Counter()
    for (label, pair), n in counts.items():
        firsts[label, pair // STATES] += n
        seconds[label, pair % STATES] += n
        seconds[label, None] += n

    def chance(label: bool, pair: int) -> float:
        second = (seconds[label, pair % STATES] + 1) / (seconds[label, None] + STATES)
        return (counts.get((label, pair), 0) + PRIOR_PAIRS * second) / (firsts[label, pair // STATES] + PRIOR_PAIRS)

    return [math.log(chance(True, p) / chance(False, p)) for p in range(STATES * STATES)]


def mean_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string of two or more characters."""
    table = F.array(*[F.lit(r) for r in ratios])
    return X.let(symbol_pairs(token), lambda pairs: F.aggregate(
        pairs, F.lit(0.0), lambda total, p: total + F.get(table, p)) / F.size(pairs))


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_documents: int = 2000) -> DataFrame:
    """Strings to train on: words of a corpus as ordinary ones, digests as random ones.

    The words come from at most ``max_documents`` documents, those whose id
    has the smallest hash. Words with a digit are left out, as they may be
    credentials themselves. Each word also yields a digest in base 64, cut to
    the length of a key, as a random string.
    """
    place = F.xxhash64(id_col)
    last = docs.select(place.alias("place")).orderBy("place").limit(max_documents).agg(F.max("place")).first()[0]
    chosen = docs.filter(place <= F.lit(last).cast("long"))
    word = chosen.select(F.explode(F.regexp_extract_all(
        X.text_or_empty(text_col), F.lit(r"[A-Za-z_/+-]{6,}+(?![0-9])"), F.lit(0))).alias("word")).distinct()
    digest = F.substring(F.base64(F.unhex(F.sha2(F.col("word").cast("binary"), 256))), 1, 40)
    return word.select(F.explode(F.array(
        F.struct(F.col("word").alias("token"), F.lit(False).alias("random")),
        F.struct(digest.alias("token"), F.lit(True).alias("random")))).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Add ``found``: per document the spans of credentials with their kind.

    Positions count code points and end before ``end``. Strings found by the
    models alone have the kind ``random`` and overlap none of the others. A
    null or empty text has none.
    """
    text = F.col("_text")
    only = lambda has, spans: F.when(has, spans).otherwise(X.no_spans())
    value = lambda s: F.regexp_extract(s["value"], ASSIGNMENT, 1)
    spans = {
        "assign": only(text.rlike(ASSIGNMENT), F.filter(X.matches(text, ASSIGNMENT), lambda s: F.length(value(s)) >= 6)),
        "access": only(text.contains("AKIA"), X.matches(text, ACCESS_KEY)),
        "hex": only(text.rlike(HEXADECIMAL), X.matches(text, HEXADECIMAL)),
        "random": only(text.rlike(CANDIDATE), F.filter(
            X.matches(text, CANDIDATE), lambda s: mean_ratio(s["value"], ratios) >= MIN_RATIO)),
    }
    listed = docs.withColumn("_text", X.text_or_empty(text_col)).withColumns(
        {f"_{k}": X.labelled(v, k, i) for i, (k, v) in enumerate(spans.items())}).drop("_text")
    return (listed.withColumn("_sure", F.concat("_assign", "_access", "_hex"))
            .withColumn("found", F.concat("_sure", F.filter("_random", lambda s: ~X.overlaps(s, F.col("_sure")))))
            .drop("_sure", *[f"_{k}" for k in KINDS]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models on the corpus's own words and list the credentials of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratios(labelled_strings(docs))).select("doc_id", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["rank"] < 3)
    return found.select("doc_id", *[count(k) for k in KINDS[:3]],
                        F.sha2(X.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        X.span_list(F.col("found")).alias("spans"))
