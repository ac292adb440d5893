"""Cleaning operators: coordinates, plausibility, spread, outliers, sizes and names.

Group statistics are computed with ``groupBy().agg`` (partial aggregation
map-side) and joined back to the rows through ``join_group_table``, which
broadcasts the per-group table only after checking its size. No operator here
partitions row-level data by species, so a species holding a large share of
the rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborcast.config import CleaningRules
from arborcast.functions.text import word_count
from arborcast.operators.spline import with_residuals
from arborcast.session import join_group_table, materialize

RULES = CleaningRules()


def harmonise_coords(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Null both coordinates when either is missing; add ``has_coords``."""
    ok = F.col(x).isNotNull() & F.col(y).isNotNull()
    return (df.withColumn(x, F.when(ok, F.col(x)))
            .withColumn(y, F.when(ok, F.col(y)))
            .withColumn("has_coords", ok))


def flag_coord_duplicates(df: DataFrame, x: str = "x", y: str = "y", order: str = "record_id") -> DataFrame:
    """Flag rows whose (x, y) repeats an earlier row's; nulls compare equal.

    Adds ``duplicated`` (false for the smallest ``order`` of each pair) and
    ``group_size``. One aggregation per coordinate pair, then a null-safe
    equi-join back; adaptive execution splits a hot pair such as (null, null).
    """
    groups = (df.groupBy(F.col(x).alias("_gx"), F.col(y).alias("_gy"))
              .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("group_size")))
    cond = F.col(x).eqNullSafe(F.col("_gx")) & F.col(y).eqNullSafe(F.col("_gy"))
    joined = df.join(groups, cond, "inner")
    return joined.withColumn("duplicated", F.col(order) != F.col("_first")).drop("_gx", "_gy", "_first")


def dedupe_coords(df: DataFrame, x: str = "x", y: str = "y", order: str = "record_id") -> DataFrame:
    """Keep the first row of each coordinate pair (nulls compare equal)."""
    first = df.groupBy(x, y).agg(F.min_by(F.struct(*df.columns), order).alias("_row"))
    return first.select("_row.*")


def filter_plausible(df: DataFrame, rules: CleaningRules = RULES, dbh: str = "dbh_cm",
                     days: str = "days") -> DataFrame:
    """Round diameters to 0.1 (half to even), drop implausible new plantings and
    tiny trees, then add the nursery age offset. Null diameter or age drops."""
    d = F.bround(F.col(dbh), 1)
    out = df.where(F.col(dbh).isNotNull() & F.col(days).isNotNull()).withColumn(dbh, d)
    out = out.where(~((F.col(days) == 0) & (F.col(dbh) > rules.max_new_planting_dbh)))
    out = out.where(F.col(dbh) >= rules.min_dbh)
    return out.withColumn(days, F.col(days) + F.lit(rules.nursery_days))


def filter_group_spread(df: DataFrame, group: str = "species", rules: CleaningRules = RULES,
                        dbh: str = "dbh_cm", days: str = "days") -> DataFrame:
    """Keep groups whose sample sd of diameter and of age exceed the minimums."""
    stats = (df.groupBy(group)
             .agg(F.stddev_samp(dbh).alias("_sd_d"), F.stddev_samp(days).alias("_sd_t"))
             .where((F.col("_sd_d") > rules.min_sd_dbh) & (F.col("_sd_t") > rules.min_sd_days))
             .select(group))
    return join_group_table(df, stats, [group], "left_semi")


def trim_zscore(df: DataFrame, group: str = "species", cols: tuple[str, ...] = ("dbh_cm", "days"),
                z: float = RULES.z_limit) -> DataFrame:
    """Keep rows with |v - mean| / sd < z, one column after another with the
    statistics recomputed on the survivors. A zero or undefined sd drops the group."""
    out = df
    for c in cols:
        stats = out.groupBy(group).agg(F.avg(c).alias("_mu"), F.stddev_samp(c).alias("_sd"))
        joined = join_group_table(out, stats, [group], "inner")
        keep = (F.col("_sd") > 0) & (F.try_divide(F.abs(F.col(c) - F.col("_mu")), F.col("_sd")) < z)
        out = materialize(joined.where(keep).drop("_mu", "_sd"))
    return out


def trim_residuals(df: DataFrame, group: str = "species", x: str = "days", y: str = "dbh_cm",
                   rules: CleaningRules = RULES) -> DataFrame:
    """In groups of at least ``residual_min_rows`` rows, keep rows whose spline
    residual is under ``residual_k`` sample sds of the residuals; one pass.
    Smaller groups pass whole."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    sized = join_group_table(df, sizes, [group], "inner")
    big = sized.where(F.col("_n") >= rules.residual_min_rows).drop("_n")
    small = sized.where(F.col("_n") < rules.residual_min_rows).drop("_n")
    fitted = materialize(with_residuals(big, [group], x, y))
    sd = fitted.groupBy(group).agg(F.stddev_samp("residual").alias("_sdr"))
    kept = join_group_table(fitted, sd, [group], "inner") \
        .where(F.abs(F.col("residual")) < rules.residual_k * F.col("_sdr")) \
        .drop("_sdr", "fitted", "residual", "shrinkage")
    return kept.unionByName(small)


def filter_group_size(df: DataFrame, group: str, min_rows: int) -> DataFrame:
    """Keep groups with at least ``min_rows`` rows."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows).select(group)
    return join_group_table(df, sizes, [group], "left_semi")


def filter_species_names(df: DataFrame, group: str = "species", rules: CleaningRules = RULES) -> DataFrame:
    """Keep well-sampled species named by at least genus and epithet."""
    named = df.where(word_count(group) >= rules.min_name_words)
    return filter_group_size(named, group, rules.min_species_rows)


def training_rows(trees: DataFrame) -> DataFrame:
    """The inventory columns the model training table works on, with usable values."""
    return trees.select("record_id", "species", "dbh_cm", "days") \
        .where(F.col("species").isNotNull() & F.col("dbh_cm").isNotNull() & F.col("days").isNotNull())


def build_training_table(trees: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Clean inventory trees into the model training table.

    In order: plausibility filter, species spread filter, z-score trims on
    diameter then age, spline residual trim, species size and name filters.
    Each step's result is checkpointed so later group statistics do not
    recompute the earlier ones.
    """
    base = materialize(filter_plausible(training_rows(trees), rules))
    spread = materialize(filter_group_spread(base, "species", rules))
    trimmed = trim_zscore(spread, "species", ("dbh_cm", "days"), rules.z_limit)
    resid = materialize(trim_residuals(trimmed, "species", "days", "dbh_cm", rules))
    return materialize(filter_species_names(resid, "species", rules))
