"""Metrics and yearly increments exchanged as one CSV file per species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.operators import stats
from arborcast.plans.growth import bin_predicted, increments
from arborcast.session import work_dir
from arborcast.sources.tables import partition_value, write_table

METRICS = ["rmse", "mae", "rsq", "ccc"]


def write_species_csv(df: DataFrame, path: str) -> None:
    """One CSV file per species, in a folder named for it; the species isn't a column of the file.

    Meant for tables with a few rows a species: one task writes each file.
    """
    named = df.withColumn("file", partition_value("species")).drop("species")
    named.repartition("file").write.partitionBy("file").option("header", True).option("nullValue", "NA").csv(path)


def read_species_csv(spark: SparkSession, path: str, columns: str, names: DataFrame) -> DataFrame:
    """All files that ``write_species_csv`` wrote at ``path``; ``names`` lists the species of each folder name."""
    rows = spark.read.schema(f"{columns}, file string").option("header", True).option("nullValue", "NA").csv(path)
    return rows.join(names, "file").drop("file")


def collect_species_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each species' accuracy and historic increments as CSV files, read them back and join them.

    Species names may be too long for a file name or hold characters it can't,
    so the list ``names`` beside the files gives the species of each.
    """
    path = out_dir or work_dir(spark, "species-files")
    metrics = stats.regression_metrics(bin_predicted(spark, data_dir), ["species"], "dbh_cm", "pred")
    write_species_csv(metrics.unpivot("species", METRICS, "metric", "estimate"), f"{path}/metrics")
    curves = increments(spark, data_dir).where("scenario = 'historic'")
    write_species_csv(curves.select("species", "year", "increment"), f"{path}/increments")
    write_table(metrics.select(partition_value("species").alias("file"), "species"), f"{path}/names")

    names = spark.read.parquet(f"{path}/names")
    accuracy = read_species_csv(spark, f"{path}/metrics", "metric string, estimate double", names) \
        .groupBy("species").pivot("metric", METRICS).agg(F.first("estimate"))
    growth = read_species_csv(spark, f"{path}/increments", "year long, increment double", names) \
        .groupBy("species").agg(F.count(F.lit(1)).alias("years"), F.avg("increment").alias("mean_increment"))
    return accuracy.join(growth, "species", "left")
