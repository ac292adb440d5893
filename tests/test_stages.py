"""Shared stages are kept as tables from which a later step reads only its columns."""

from pyspark.sql import functions as F

from arborcast.session import materialize


def test_a_stage_reads_only_the_columns_in_use(spark):
    kept = materialize(spark.range(3).select("id", (F.col("id") * 2).alias("twice"), F.lit("x").alias("label")))
    used = kept.select("twice")
    assert "ReadSchema: struct<twice:bigint>" in used._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.twice for r in used.collect()) == [0, 2, 4]
