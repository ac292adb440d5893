"""Running totals over the whole order of a table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborcast.session import work_dir


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, per entry of ``totals``, the sum of its value over all rows before this one.

    Rows are dealt out by ranges of ``order`` and written once, so that both
    uses below see the same ranges. Each range then starts from the sum of the
    ranges before it. Rows that tie keep one order throughout.
    """
    path = f"{work_dir(df.sparkSession, 'ordered')}/rows"
    values = {f"_value_{name}": value for name, value in totals.items()}
    (df.withColumns(values).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values])
    starts = ranges.select("_range", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_start{v}") for v in values])
    sums = {name: F.col(f"_start_value_{name}") + F.coalesce(F.sum(f"_value_{name}").over(within), F.lit(0))
            for name in totals}
    return rows.join(starts, "_range").select(*df.columns, *[v.alias(name) for name, v in sums.items()])
