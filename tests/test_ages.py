"""Ages are read off the growth curves in arrays."""

from pyspark.sql import functions as F

from arborcast.plans.ages import age_at


def planned(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_ages_are_read_off_in_arrays(spark):
    curve = "array(named_struct('days', 0D, 'fit', 2D), named_struct('days', 10D, 'fit', 4D), named_struct('days', 20D, 'fit', 3D))"
    rows = spark.createDataFrame([(1.0,), (3.0,), (5.0,), (None,)], "d double").withColumn("curve", F.expr(curve))
    ages = rows.select("d", age_at("curve", "fit", F.col("d")).alias("age"))
    assert "lambdafunction" not in planned(ages)
    assert {r.d: r.age for r in ages.collect()} == {1.0: 0.0, 3.0: 5.0, 5.0: None, None: None}
