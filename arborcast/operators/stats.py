"""Grouped statistics: bins, trend flags, curves, accuracy metrics and profiles.

All statistics are hash aggregations (partial results combine map-side);
windows appear only over small group-level tables (species x bins), never
over row-level data partitioned by species.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arborcast.config import YEAR_DAYS
from arborcast.operators.spline import COEF_COLUMNS, fit_spline, spline_se, spline_value
from arborcast.session import join_group_table, materialize


def binned_mean(df: DataFrame, group: str = "species", x: str = "days", y: str = "dbh_cm",
                width: int = YEAR_DAYS) -> DataFrame:
    """Mean of ``y`` and row count per group and upper bin edge ceil(x / width) * width; bin 0 dropped."""
    binned = df.withColumn("bin", (F.ceil(F.col(x) / width) * width).cast("long")).where(F.col("bin") != 0)
    return binned.groupBy(group, "bin").agg(F.avg(y).alias("mean_dbh"), F.count(F.lit(1)).alias("n"))


def inversion_flag(bins: DataFrame, group: str = "species", value: str = "mean_dbh", order: str = "bin") -> DataFrame:
    """Among the bins holding a group's minimum or maximum mean, in bin order:
    true when every step falls (one bin: true; equal neighbours: false)."""
    w = Window.partitionBy(group)
    ext = (bins.withColumn("_mn", F.min(value).over(w)).withColumn("_mx", F.max(value).over(w))
           .where((F.col(value) == F.col("_mn")) | (F.col(value) == F.col("_mx"))))
    stepped = ext.withColumn("_prev", F.lag(value).over(Window.partitionBy(group).orderBy(order)))
    return (stepped.groupBy(group)
            .agg(F.coalesce(F.bool_and(F.when(F.col("_prev").isNotNull(), F.col(value) < F.col("_prev"))),
                            F.lit(True)).alias("minmax_dif")))


def tail_decline_flag(bins: DataFrame, group: str = "species", value: str = "mean_dbh", order: str = "bin",
                      min_bins: int = 5, drop: float = -10.0) -> DataFrame:
    """With at least ``min_bins`` bins: spline the bin means and flag a last fitted
    step below ``drop``. Fewer bins give null."""
    counts = bins.groupBy(group).agg(F.count(F.lit(1)).alias("_nb"))
    enough = bins.join(counts.where(F.col("_nb") >= min_bins), group, "left_semi")
    coefs = fit_spline(enough, [group], order, value)
    fitted = enough.join(coefs, group).withColumn("_f", spline_value(F.col(order).cast("double"))).drop(*COEF_COLUMNS)
    ranked = fitted.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(F.col(order).desc())))
    last_two = ranked.where(F.col("_r") <= 2).groupBy(group).agg(
        (F.max(F.when(F.col("_r") == 1, F.col("_f"))) - F.max(F.when(F.col("_r") == 2, F.col("_f")))).alias("_step"))
    flags = last_two.select(group, (F.col("_step") < drop).alias("decrease_trend"))
    return counts.select(group).join(flags, group, "left")


def growth_curve_points(df: DataFrame, group: str = "species", x: str = "days", y: str = "dbh_cm",
                        points: int = 80, z: float = 1.96) -> DataFrame:
    """Each group's spline on ``points`` evenly spaced x values with a ``z``-sd band."""
    coefs = fit_spline(df, [group], x, y)
    ranges = df.groupBy(group).agg(F.min(x).alias("_xmin"), F.max(x).alias("_xmax"))
    grid = ranges.withColumn("point", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(points).cast("long"))))
    grid = grid.withColumn(x, F.col("_xmin") + (F.col("point") - 1) * (F.col("_xmax") - F.col("_xmin")) / (points - 1))
    joined = grid.join(coefs, group)
    out = (joined.withColumn("fit", spline_value(F.col(x))).withColumn("_se", spline_se(F.col(x)))
           .withColumn("lower", F.col("fit") - z * F.col("_se")).withColumn("upper", F.col("fit") + z * F.col("_se")))
    return out.select(group, "point", x, "fit", "lower", "upper")


def regression_metrics(df: DataFrame, keys: list[str], y: str, pred: str) -> DataFrame:
    """Per group: n, RMSE, MAE, squared Pearson correlation and concordance (sample moments)."""
    e = F.col(y) - F.col(pred)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.covar_samp(y, pred).alias("_cov"), F.var_samp(y).alias("_vy"), F.var_samp(pred).alias("_vp"),
        F.avg(y).alias("_my"), F.avg(pred).alias("_mp"))
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vy") * F.col("_vp")))
    ccc = F.try_divide(2 * F.col("_cov"), F.col("_vy") + F.col("_vp") + F.pow(F.col("_my") - F.col("_mp"), 2))
    return agg.select(*keys, "n", "rmse", "mae", (r * r).alias("rsq"), ccc.alias("ccc"))


def bin_mean_predictor(df: DataFrame, group: str = "species", x: str = "days", y: str = "dbh_cm",
                       width: int = YEAR_DAYS, out: str = "pred") -> DataFrame:
    """A simple reference predictor: the mean of ``y`` in the row's group and ceil(x / width) bin."""
    binned = df.withColumn("_yb", F.ceil(F.col(x) / width))
    means = binned.groupBy(group, "_yb").agg(F.avg(y).alias(out))
    return join_group_table(binned, means, [group, "_yb"]).drop("_yb")


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts per group."""
    q = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    joined = join_group_table(df.select(*keys, value), q, keys)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    v = F.col(value)
    return joined.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("lower"), F.max(F.when(v <= hi_fence, v)).alias("upper"),
        F.count(F.when((v < lo_fence) | (v > hi_fence), 1)).alias("outliers"))


def approx_quantiles(df: DataFrame, group: str, value: str, probs=(0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error about 1/accuracy of the group's rows)."""
    arr = F.percentile_approx(value, list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(arr.alias("_v"))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    zipped = F.arrays_zip(probs_col.alias("q"), F.col("_v").alias("v"))
    return agg.select(group, F.explode(zipped).alias("_z")).select(
        group, F.col("_z.q").alias("q"), F.col("_z.v").alias(value))


def approx_distinct(df: DataFrame, group: str, key, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``key`` count (HyperLogLog++) and exact row count per group."""
    return df.groupBy(group).agg(F.approx_count_distinct(key, rsd).alias("trees"),
                                 F.count(F.lit(1)).alias("readings"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, minus ``exclude``."""
    kinds = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def histograms(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width counts of each column over its own [min, max]; the maximum
    falls in the last bin, a constant column in bin 1; empty bins give 0.

    Each task counts all columns in arrays, so only its counts are shuffled.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    limits = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), F.min(f"_{i}").alias("_lo"), F.max(f"_{i}").alias("_hi"))
                       for i, c in enumerate(cols)])
    ranges = materialize(values.agg(limits.alias("_r")).select(F.inline("_r")).where(F.col("_lo").isNotNull()))
    known = [(r["place"], r["_lo"], r["_hi"]) for r in ranges.collect()]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(cols), bins + 1), np.int64)
        for batch in batches:
            for place, lo, hi in known:
                v = np.asarray(batch.column(place).drop_null())
                at = np.minimum(np.floor((v - lo) / ((hi - lo) / bins)) + 1, bins) if hi != lo else np.ones(len(v))
                found[place] += np.bincount(at.astype(np.int64), minlength=bins + 1)
        place, at = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(at), pa.array(found[place, at])], ["place", "bin", "n"])
    counts = values.mapInArrow(count, "place int, bin bigint, n bigint").groupBy("place", "bin").agg(F.sum("n").alias("n"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(bins).cast("long"))))
    grid = grid.withColumn("lower", F.col("_lo") + (F.col("bin") - 1) * width) \
        .withColumn("upper", F.col("_lo") + F.col("bin") * width)
    return grid.join(counts, ["place", "bin"], "left").select(
        "column", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of columns (null when either is constant).

    Each task sums up the products of all pairs with matrix products, on values
    less their column's mean, so large values lose no digits.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    known = values.agg(*[f(f"_{i}").alias(f"{name}{i}") for i in range(len(cols)) for name, f in (("mean", F.avg), ("lo", F.min), ("hi", F.max))]).first()
    middle = np.array([known[f"mean{i}"] or 0.0 for i in range(len(cols))])
    varied = [i for i in range(len(cols)) if known[f"lo{i}"] != known[f"hi{i}"]]
    first, second = np.indices((len(cols), len(cols)), np.int32).reshape(2, -1)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, both = np.zeros((3, len(cols), len(cols)))
        for batch in batches:
            there = np.column_stack([np.asarray(pc.is_valid(c), float) for c in batch.columns])
            x = (np.column_stack([np.asarray(pc.fill_null(c, 0.0)) for c in batch.columns]) - middle) * there
            n, sums, both = n + there.T @ there, sums + x.T @ there, both + x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (first, second, n.ravel(), sums.ravel(), sums.T.ravel(), both.ravel())],
                                         ["a", "b", "n", "sum_a", "sum_b", "both"])
    moments = values.mapInArrow(products, "a int, b int, n double, sum_a double, sum_b double, both double").groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sum_a", "sum_b", "both")])
    shared = F.try_divide(F.col("both") - F.try_divide(F.col("sum_a") * F.col("sum_b"), F.col("n")), F.col("n") - 1)
    shared = materialize(moments.select("a", "b", shared.alias("shared")))
    own = shared.filter("a = b")
    r = F.when(F.col("a").isin(varied) & F.col("b").isin(varied), F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.try_divide(F.col("shared"), F.sqrt(F.col("of_a") * F.col("of_b")))))
    name = F.array(*[F.lit(c) for c in cols])
    pairs = df.sparkSession.range(len(cols) ** 2).select(
        F.floor(F.col("id") / len(cols)).cast("int").alias("a"), (F.col("id") % len(cols)).cast("int").alias("b"))
    return (pairs.join(shared, ["a", "b"], "left").join(own.select("a", F.col("shared").alias("of_a")), "a", "left")
            .join(own.select("b", F.col("shared").alias("of_b")), "b", "left")
            .select(name[F.col("a")].alias("col_a"), name[F.col("b")].alias("col_b"), r.alias("r")))


def describe_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Level counts, shares and cumulative shares (levels by count desc, then level)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                                         for c in cols])).alias("_p")).select("_p.*")
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column"))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("level").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("column", "level", "n", (F.col("n") / total).alias("share"),
                         (F.sum("n").over(w) / total).alias("cum_share"))


def association(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square (no continuity correction), degrees of freedom and Cramer's V of two class columns.

    Empty cells of the contingency table contribute their expected count, and
    expected counts over all cells sum to n, so only observed cells are visited.
    """
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("_o"))
    whole = Window.partitionBy()
    cells = (pairs.withColumn("_ra", F.sum("_o").over(Window.partitionBy(a)))
             .withColumn("_cb", F.sum("_o").over(Window.partitionBy(b)))
             .withColumn("n", F.sum("_o").over(whole)))
    exp = F.col("_ra") * F.col("_cb") / F.col("n")
    out = cells.agg(F.first("n").alias("n"), F.sum(F.pow(F.col("_o") - exp, 2) / exp).alias("_obs"),
                    F.sum(exp).alias("_exp"), F.countDistinct(a).alias("_r"), F.countDistinct(b).alias("_c"))
    chi2 = F.col("_obs") + (F.col("n") - F.col("_exp"))
    k = F.least(F.col("_r"), F.col("_c"))
    return out.select(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col("n").cast("long").alias("n"),
                      chi2.alias("chi2"), ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("long").alias("df"),
                      F.when(k > 1, F.sqrt(F.try_divide(chi2, F.col("n") * (k - 1)))).alias("cramers_v"))
