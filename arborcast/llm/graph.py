"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborcast.session import work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every node that has a link; a component is named by its smallest id.

    Each pass first ties all larger neighbours of a node to its smallest
    neighbour, then all smaller ones. The links end up as stars round the
    smallest ids after a number of passes in the order of the logarithm of
    the component's size. Every pass is written out, so a lost executor costs
    one pass; the driver reads one row of sums to see whether anything moved.
    """
    spark, path = links.sparkSession, work_dir(links.sparkSession, "components")
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    links.filter(F.col(a) != F.col(b)).select(high, low).distinct().write.parquet(f"{path}/0")
    now, before, step = spark.read.parquet(f"{path}/0"), None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, step = state, step + 1
        both = now.union(now.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        wide = (both.filter("other > node").join(least, "node")
                .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        lowest = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = wide.join(lowest, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link")).select("link.*")
        narrow.filter("high != low").distinct().write.parquet(f"{path}/{step}")
        now = spark.read.parquet(f"{path}/{step}")
    roots = now.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
