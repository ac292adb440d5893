"""Phrases whose words occur together more often than apart, per language.

Words, pairs, threes and fours are counted one length after the other. A
phrase can only be frequent if its parts are, so each pass counts only phrases
made from frequent ones. The tasks know these as sets of bits (see
``arborcast.llm.phrase_counts``), however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborcast.llm.phrase_counts import bit_places, count_phrases, phrase_hashes, slices
from arborcast.session import work_dir
from arborcast.sources.tables import read_table

RANKED = 8_000_000  # frequent phrases of a length that a set of bits has room for; with more, it lets more rare ones pass
TEXT_BYTES = 4 << 20  # texts counted at once in a task
_BITS_PER_PHRASE = 32
_BITMAP_BITS = 1 << 15  # of Spark's bitmap functions
_SHARES = 64  # parts of a language's phrases that are cut to the best ones before these meet


def _count(docs: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """Phrases of the next length and their counts, summed up per language."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for part in slices(texts, TEXT_BYTES):
                    phrases, counts = count_phrases(part, lang, shared.value)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases.cast(pa.string()), pa.array(counts)],
                                                     ["lang", "phrase", "a"])
    return docs.mapInArrow(count, "lang string, phrase string, a bigint").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _set_of_bits(found: DataFrame, size: int, ranked: int) -> np.ndarray:
    """The bits of the phrases ``found``, all of ``size`` words; its length is bounded by ``ranked``."""
    bits = 1 << max(3, (_BITS_PER_PHRASE * min(found.count(), ranked)).bit_length())

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                phrases = batch["phrase"].filter(pc.equal(batch["lang"], lang))
                yield pa.RecordBatch.from_arrays([pa.array(bit_places(phrase_hashes(phrases, lang, size), bits).astype(np.int64) + 1)], ["place"])
    maps = found.select("lang", "phrase").mapInArrow(place, "place bigint").groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    known = np.zeros((max(1, bits // _BITMAP_BITS), _BITMAP_BITS // 8), np.uint8)
    for row in maps.collect():
        known[row.bucket - 1] = np.frombuffer(row.bitmap, np.uint8)
    return known.ravel()[:bits // 8]


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, min_count: int = 30,
                     ranked: int = RANKED) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs at least ``min_count`` times, and each language's number of words.

    Words have their letters A to Z in lower case. A phrase doesn't reach across
    the marks . , ; : ! ? or a line's end. Null texts have no words, and a null
    language counts as ``und``.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "phrases")
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    _count(docs, []).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    known: list[np.ndarray] = []
    for size in range(1, longest + 1):
        counts = _count(docs, known) if known else words
        counts.filter(F.col("a") >= min_count).withColumn("words", F.lit(size)).write.parquet(f"{path}/frequent/words={size}")
        if size < longest:
            known = [*known, _set_of_bits(spark.read.parquet(f"{path}/frequent/words={size}"), size, ranked)]
    return (spark.read.schema("lang string, phrase string, a bigint, words int").parquet(f"{path}/frequent"),
            words.groupBy("lang").agg(F.sum("a").alias("n")))


def _words(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, min_count: int = 30,
                 cover_percent: int = 80, most: int = 2000, ranked: int = RANKED) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to ``longest`` words.

    A phrase that occurs a times, cut into two parts that occur l and r times,
    scores floor(2,000,000 a / (l + r)); its weakest cut counts, of equal ones
    the first. A phrase is left out if a longer frequent one holds it and
    occurs at least ``cover_percent`` % as often. An empty table gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, text_col, lang_col, longest, min_count, ranked)
    longer = phrases.filter("words > 1")
    cut = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    cut = (cut.withColumn("part", _words(F.col("phrase"), 1, F.col("k"))).join(parts, ["lang", "part"]).withColumnRenamed("times", "l")
           .withColumn("part", _words(F.col("phrase"), F.col("k") + 1, F.col("words"))).join(parts, ["lang", "part"]).withColumnRenamed("times", "r"))
    score = F.expr("(cast(a as decimal(30,0)) * 2000000) div (l + r)")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = longer.filter("words > 2").select(
        "lang", F.col("a").alias("outer"), "phrase", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "outer", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - F.col("size") + 1), lambda i: _words(F.col("phrase"), i, F.col("size")))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = (scored.join(covered, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("outer") < cover_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))
    for part in (["lang", share], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*best))).filter(F.col("rank") <= most)
    # One row per language.
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of the corpus in each language."""
    return collocations(read_table(spark, data_dir, "documents"))
