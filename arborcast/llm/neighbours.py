"""Nearest neighbours of many vectors by inner product, through an index of proximity graphs.

``build_index`` deals the different vectors out to shards of bounded size and
links each shard's vectors into a graph. ``find_neighbours`` searches every
shard for every query and keeps the best of all shards. Scores are exact; a
few neighbours may be missed, fewer with a larger ``width``.

A graph needs distances, so each vector gets one more component that brings
all of a shard to the same length: then the nearest vector is the one with the
largest inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborcast.llm import proximity_graph
from arborcast.llm.vectors import all_finite, as_doubles, lists, matrix
from arborcast.session import work_dir
from arborcast.sources.tables import read_table

SHARD_ROWS = 16_384
QUERY_BLOCK = 16_384
DEGREE, BUILD_WIDTH, SLACK = 32, 64, 1.2
_INDEX = "size int, shard int, place int, start int, ids array<bigint>, v array<double>, links array<int>"
_FOUND = "query_id bigint, query bigint, vec_id bigint, score double"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector that is finite and not zero, as ``id`` and ``v``."""
    some = F.exists(as_doubles(vector_col), lambda v: v != 0)
    return rows.filter(F.col(id_col).isNotNull() & all_finite(vector_col) & some).select(
        F.col(id_col).cast("bigint").alias("id"), as_doubles(vector_col).alias("v"))


def _equal_length(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one more component, and the length they all have then."""
    squares = np.einsum("ij,ij->i", x, x)
    longest = float(squares.max())
    return np.column_stack([x, np.sqrt(longest - squares)]).astype(np.float32), math.sqrt(longest)


def _link(shard: pa.Table) -> pa.Table:
    shard = shard.combine_chunks()
    links, start = proximity_graph.build(_equal_length(matrix(shard["v"].combine_chunks()))[0], DEGREE, BUILD_WIDTH, SLACK)
    rows = len(links)
    return pa.table({"size": shard["size"], "shard": shard["shard"], "place": pa.array(np.arange(rows, dtype=np.int32)),
                     "start": pa.array(np.full(rows, start, np.int32)), "ids": shard["ids"], "v": shard["v"],
                     "links": lists(links.astype(np.int32))})


def build_index(rows: DataFrame, path: str, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 20,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write an index of all usable vectors to the new folder ``path`` and return it.

    Equal vectors are one entry. It names their ``most`` + 1 smallest ids; in a
    search for up to ``most`` neighbours the others can't be among them. Rows
    without an id or with a null, zero or non-finite vector are left out.
    """
    spark = rows.sparkSession
    smallest = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    (usable_vectors(rows, id_col, vector_col).withColumn("nth", smallest).filter(F.col("nth") <= most + 1)
     .groupBy("v").agg(F.array_sort(F.collect_set("id")).alias("ids")).write.parquet(f"{path}/vectors"))
    vectors = spark.read.parquet(f"{path}/vectors")
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    dealt = vectors.select(F.size("v").alias("size"), F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"), "ids", "v")
    dealt.groupBy("size", "shard").applyInArrow(_link, _INDEX).write.parquet(f"{path}/graphs")
    return spark.read.parquet(f"{path}/graphs")


def _searcher(most: int, width: int):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "query", "vec_id", "score"]
        if not len(shard) or not len(queries):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], names)
        shard = shard.sort_by("place").combine_chunks()
        x, q = matrix(shard["v"].combine_chunks()), matrix(queries["v"].combine_chunks())
        even, length = _equal_length(x)
        scaled = q * (length / np.linalg.norm(q, axis=1))[:, None]
        found = proximity_graph.search(even, matrix(shard["links"].combine_chunks(), np.int32), shard["start"][0].as_py(),
                                       np.column_stack([scaled, np.zeros(len(q))]).astype(np.float32), max(width, most + 1))
        found = found[:, :most + 1 + (width - most) // 4]  # single precision may swap close ones
        query, place = np.nonzero(found >= 0)
        entry = found[query, place]
        score = np.einsum("ij,ij->i", q[query], x[entry])
        ids = shard["ids"].combine_chunks()
        count = np.asarray(ids.value_lengths())[entry]
        first = np.asarray(ids.offsets)[entry] - np.asarray(ids.offsets)[0]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        vec = np.asarray(ids.flatten())[np.repeat(first, count) + nth]
        query, score = np.repeat(query, count), np.repeat(score, count)
        other = vec != np.asarray(queries["id"])[query]
        query, score, vec = query[other], score[other], vec[other]
        order = np.lexsort((vec, -score, query))
        query, score, vec = query[order], score[order], vec[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < most
        query = query[best]
        return pa.table([np.asarray(queries["id"])[query], np.asarray(queries["query"])[query], vec[best], score[best]], names)
    return search


def find_neighbours(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    most: int = 20, width: int = 200) -> DataFrame:
    """The up to ``most`` nearest indexed vectors of each query, other than those with its own id.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id. ``most`` must not exceed that of the index. Vectors of different
    length are never compared. Queries without an id or with a null, zero or
    non-finite vector have no rows; rows that repeat an id with another vector
    are queries of their own.
    """
    asked = usable_vectors(queries, id_col, vector_col).distinct().withColumn("query", F.xxhash64("id", "v"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    keys = ["size", "shard", "block"]
    shards = index.select("size", F.col("shard").alias("in_shard")).distinct()
    asked = asked.select("*", F.size("v").alias("size"), F.pmod("query", F.lit(blocks)).alias("block")).join(shards, "size").withColumnRenamed("in_shard", "shard")
    shared = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    found = shared.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_searcher(most, width), _FOUND)
    nearest = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty neighbours of every twentieth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return find_neighbours(build_index(rows, work_dir(spark, "neighbours")), rows.filter("vec_id % 20 = 0"))
