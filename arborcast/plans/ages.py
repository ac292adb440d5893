"""Ages of trees recorded without a usable one, read off their species' growth curve."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.config import CleaningRules
from arborcast.plans.growth import growth_curves
from arborcast.session import join_group_table
from arborcast.sources import load_trees

MAX_AGE_DAYS = 36_500
MAX_DBH = 500


def _age_at(days: pa.Array, sizes: pa.Array, diameter: pa.Array) -> pa.Array:
    counts = np.asarray(pc.list_value_length(days))
    starts = np.cumsum(counts) - counts
    age, size, wanted = (np.asarray(pc.fill_null(v.cast(pa.float64()), np.nan)) for v in (days.flatten(), sizes.flatten(), diameter))
    reached = np.flatnonzero(size >= np.repeat(wanted, counts))
    place = np.append(reached, len(size))[np.searchsorted(reached, starts)]
    found = np.full(len(starts), np.nan)
    there = place < starts + counts
    first, later = there & (place == starts), there & (place > starts)
    found[first] = age[place[first]]
    here = place[later]
    found[later] = age[here - 1] + (wanted[later] - size[here - 1]) / (size[here] - size[here - 1]) * (age[here] - age[here - 1])
    return pa.array(found, from_pandas=True)


def age_at(curve: str, value: str, diameter: Column) -> Column:
    """The earliest age at which ``value`` of a curve reaches the diameter, straight between its points.

    ``curve`` is an array of points in order of ``days``. Its first age where it
    starts at the diameter or above, and null where it never gets there.
    """
    return F.arrow_udf(_age_at, "double")(F.col(f"{curve}.days"), F.col(f"{curve}.{value}"), diameter)


def estimate_ages(trees: DataFrame, curves: DataFrame, nursery_days: float = CleaningRules().nursery_days) -> DataFrame:
    """Estimated age since planting, with its range, of every tree whose recorded age is missing or impossible."""
    recorded = F.when(F.col("planted_on").isNull(), F.col("days")).otherwise(F.date_diff("surveyed_on", "planted_on"))
    unaged = trees.filter((recorded.isNull() | (recorded < 0) | (recorded > MAX_AGE_DAYS)) & (F.col("dbh_cm") > 0) & (F.col("dbh_cm") < MAX_DBH))
    points = curves.groupBy("species").agg(F.array_sort(F.collect_list(F.struct("days", "fit", "lower", "upper"))).alias("curve"))
    estimates = {name: age_at("curve", value, F.col("dbh_cm")) - nursery_days
                 for name, value in (("days", "fit"), ("days_low", "upper"), ("days_high", "lower"))}
    return join_group_table(unaged.select("record_id", "species", "dbh_cm"), points, "species").select(
        "record_id", "species", "dbh_cm", *[age.alias(name) for name, age in estimates.items()])


def estimate_tree_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages of the inventory's trees that were recorded without a usable one."""
    return estimate_ages(load_trees(spark, data_dir), growth_curves(spark, data_dir))
