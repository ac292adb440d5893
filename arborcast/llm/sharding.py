"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and
the shard's number; the best score wins. A new shard can only win records for
itself, so adding one moves just the share it is due and never shifts a record
between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborcast.llm.expressions import text_or_empty
from arborcast.sources.tables import read_table

# Rows of a shard are numbered bucket by bucket, so that no task sorts a whole shard.
SLOT_BUCKETS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that a record belongs to.

    Shard ``i`` wins a share of keys in proportion to ``weights[i]``. A null
    key is a key like any other. Shards with a weight of zero get nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            high_bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard), key.isNull()), 11).cast("double")
            uniform = (high_bits + 0.5) / float(1 << 53)
            draws.append(F.struct((-F.log(uniform) / float(weight)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add each record's shard and its place in the shard, counted from 0 without gaps.

    Places follow a hash of the key and then the key, so reruns agree. Records
    that repeat a key share a shard and take neighbouring places. An empty
    table stays empty.
    """
    placed = records.withColumn(shard, rendezvous_shard(F.col(key), weights)).withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
               .select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    others = [F.col(c) for c in records.columns if c != key]
    place = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(F.col(key), F.xxhash64(*others) if others else F.lit(0)))
    return (placed.join(offsets, [shard, "_bucket"])
            .withColumn(slot, F.col("_offset") + place - 1)
            .select(*records.columns, shard, slot))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into one of equally weighted shards by its id.

    ``size`` is the bytes of the text plus one for a separator and
    ``grown_shard`` the shard the document would have if there were one more.
    """
    text = text_or_empty("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"),
                         rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).cast("int").alias("grown_shard"))
