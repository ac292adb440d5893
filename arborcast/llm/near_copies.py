"""Groups of near-identical documents by circulant MinHash.

A document is the set of its word shingles. One permutation scatters the
shingles, and a second one, shifted by one place per coordinate, gives all
coordinates of the signature. Documents that agree in a band of coordinates
become candidates, and candidates are confirmed on their full sets.

Copies with equal sets count as one document until the end. In a band's
bucket every document is first compared with the smallest id. After that only
pairs from different groups are compared, so a bucket full of near copies
costs about as many comparisons as it has members. Most pairs across groups
are ruled out by long signatures; the others are confirmed, so no link that
could join two groups is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.llm.expressions import text_or_empty
from arborcast.llm.graph import connected_components
from arborcast.llm.shingles import scramble, shingle_sets
from arborcast.session import work_dir
from arborcast.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# A pair at the limit of 75 % is missed with a probability of (1 - 0.75^4)^32, about 5 in a million.
BANDS, ROWS = 32, 4

# Of the 128 coordinates' lowest bits, pairs at the limit differ in 16 on average, with a deviation
# of 3.7. Pairs that differ in more than this many aren't compared: five deviations above.
MAX_BITS_APART = 36

# Pairs across groups are first compared on this many words of 64 signature bits. The limit is five
# deviations above the bits that differ at 75 %; it rules out nearly all pairs below 68 %.
SKETCH_WORDS = 32
MAX_SKETCH_APART = int(64 * SKETCH_WORDS * 0.125 + 5 * (64 * SKETCH_WORDS * 0.125 * 0.875) ** 0.5)

# Shingles permuted at once, so that the work stays in the processor's cache.
BLOCK = 1 << 16


def signatures(sets: list[np.ndarray], coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash coordinates of non-empty sets, one row per set."""
    sizes = np.array([len(s) for s in sets])
    out = np.empty((len(sets), coordinates), np.uint32)
    first = 0
    while first < len(sets):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), BLOCK, "right")))
        scattered = (scramble(np.concatenate(sets[first:last])) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate(([0], np.cumsum(sizes[first:last])[:-1]))
        v, t = np.empty_like(scattered), np.empty_like(scattered)
        for shift in range(coordinates):
            np.add(scattered, np.uint32(shift), out=v)
            for right, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
                np.right_shift(v, np.uint32(right), out=t)
                np.bitwise_xor(v, t, out=v)
                if factor > 1:
                    np.multiply(v, np.uint32(factor), out=v)
            out[first:last, shift] = np.minimum.reduceat(v, starts)
        first = last
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, given, text) to (id, given, n, print_1, print_2, bits_0, bits_1, bands)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = shingle_sets(part.column(2), SHINGLE_WORDS)
            n = np.array([len(s) for s in sets], np.int64)
            prints = np.frombuffer(b"".join(hashlib.blake2b(s, digest_size=16).digest() for s in sets), np.int64)
            full = np.flatnonzero(n)
            bits, bands = np.zeros((len(sets), 2), np.int64), np.zeros((len(full), BANDS), np.int64)
            if len(full):
                found = signatures([sets[k] for k in full])
                bits[full] = np.packbits((found & 1).astype(bool), axis=1).view(np.int64)
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), axis=0)
                for row in range(ROWS):
                    keys = scramble(keys + found[:, row::ROWS].astype(np.uint64))
                bands = keys.view(np.int64)
            ends = np.concatenate(([0], np.cumsum((n > 0) * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(n), pa.array(prints[::2]), pa.array(prints[1::2]), pa.array(bits[:, 0]),
                 pa.array(bits[:, 1]), pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))],
                ["id", "given", "n", "print_1", "print_2", "bits_0", "bits_1", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, shingles), the sorted hashes as bytes."""
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), SHINGLE_WORDS)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, shingles) to (id, bits_0, bits_1, ...), the lowest bits of a long signature."""
    names = ["id", *[f"bits_{k}" for k in range(SKETCH_WORDS)]]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column(1)]
            bits = np.packbits((signatures(sets, 64 * SKETCH_WORDS) & 1).astype(bool), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c) for c in bits.T.copy()]], names)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, set_a, set_b) to the (a, b) that are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _alike(a: str, b: str, words: int, most: int) -> Column:
    """Whether at most so many signature bits of two documents differ."""
    apart = [F.bit_count(F.col(f"{a}.bits_{k}").bitwiseXOR(F.col(f"{b}.bits_{k}"))) for k in range(words)]
    return sum(apart[1:], apart[0]) <= most


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents, written out with a number of its own for every row in ``_row``."""
    path = f"{work_dir(docs.sparkSession, 'near-copies')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its shingles, its group's smallest id, and whether it is the one to keep.

    Groups are the connected components of the links between documents whose
    shingle sets overlap by 75 % or more. A document without words (or with a
    null text) is linked with nothing and is its own group. Ids should be
    whole numbers. Rows that repeat an id or have none are grouped by their
    texts like all others; of each group one row is kept, the first one with
    the smallest id. A group without any id has a null one. An empty table
    gives an empty result.
    """
    return _groups(_numbered(docs.select(id_col, text_col)), id_col, text_col).drop("_row")


def _groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The groups of numbered documents, with each row's number."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col("_row").alias("id"), F.col(id_col).cast("long").alias("given"), text_or_empty(text_col).alias("text"))
    described = stored(texts.mapInArrow(
        _describe, "id long, given long, n long, print_1 long, print_2 long, bits_0 long, bits_1 long, bands array<long>"), "described")
    prints = ["n", "print_1", "print_2"]
    classes = described.filter("n > 0").groupBy(*prints).agg(F.min("id").alias("first"))
    firsts = described.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    banded = firsts.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = stored(banded.join(buckets, "band").select("band", "id", "hub"), "members")
    ids = members.select("id").distinct()
    marks = stored(described.select("id", "bits_0", "bits_1").join(ids, "id", "left_semi"), "marks")
    sets = stored(texts.select("id", "text").join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles binary"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        with_b = with_a.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        return with_b.select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a long, b long")

    to_hub = members.filter("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct().alias("p")
    near_hub = (to_hub.join(marks.alias("x"), F.col("p.a") == F.col("x.id")).join(marks.alias("y"), F.col("p.b") == F.col("y.id"))
                .filter(_alike("x", "y", 2, MAX_BITS_APART)).select("p.a", "p.b"))
    groups = connected_components(stored(confirmed(near_hub), "hub-links"))

    grouped = members.select("band", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = grouped.groupBy("band", "component").agg(F.count(F.lit(1)).alias("members"))
    mixed = parts.groupBy("band").agg(F.max_by("component", F.struct("members", "component")).alias("main"),
                                      F.count(F.lit(1)).alias("parts")).filter("parts > 1").drop("parts")
    open_members = stored(grouped.join(mixed, "band"), "open")
    bands = open_members.groupBy("id").agg(F.collect_list("band").alias("bands"))
    schema = ", ".join(["id long", *[f"bits_{k} long" for k in range(SKETCH_WORDS)]])
    sketched = stored(sets.join(bands, "id", "left_semi").mapInArrow(_sketches, schema).join(bands, "id"), "sketches")
    compared = open_members.join(sketched, "id")
    x, y = compared.filter("component != main").alias("x"), compared.alias("y")
    across = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
                    & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
                    & _alike("x", "y", SKETCH_WORDS, MAX_SKETCH_APART)
                    & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band"))  # a pair's first bucket only
                    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    label = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"group_{name}"))
    joined = (stored(confirmed(across), "links-across").join(label("a"), "a", "left").join(label("b"), "b", "left")
              .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))
    wider = connected_components(joined).select(F.col("id").alias("component"), F.col("component").alias("wider"))

    final = (groups.join(wider, "component", "left").select("id", F.coalesce("wider", "component").alias("component"))
             .union(wider.join(groups.select(F.col("id").alias("component")), "component", "left_anti")))
    named = classes.join(final.withColumnRenamed("id", "first"), "first", "left").select(
        *prints, F.coalesce("component", "first").alias("component"))
    labelled = stored(described.select("id", "given", *prints).join(named, prints, "left").select(
        "id", "given", "n", F.coalesce("component", "id").alias("component")), "labelled")
    order = F.struct(F.col("given").isNull().alias("without"), "given", "id")
    chosen = stored(labelled.groupBy("component").agg(F.min(order).alias("chosen")), "chosen")
    return labelled.join(chosen, "component").select(
        F.col("id").alias("_row"), F.col("given").alias(id_col), F.col("n").alias("n_shingles"),
        F.col("chosen.given").alias("component_id"), (F.col("id") == F.col("chosen.id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies and one of each group, with all their columns."""
    rows = _numbered(docs)
    kept = _groups(rows, id_col, text_col).filter("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-identical documents of the corpus."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
