"""Per-group penalised cubic spline: fit with two aggregations, predict by join.

The fit needs no solver. One pass finds each group's knots (min, median and
max of the distinct x); a second pass accumulates centred sums of products of
``t``, ``g`` and ``y`` with Spark's numerically stable co-moment aggregates.
The smoothing weight ``s`` then follows in closed form from those sums. Both
passes are hash aggregations with map-side partial results, so a species
holding a large share of rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborcast.functions.spline import cubic_basis
from arborcast.session import join_group_table

COEF_COLUMNS = ["_lo", "_hi", "_mid", "_nd", "_n", "_mt", "_mg", "_my", "_stt", "_a", "_b", "_w",
                "_q", "_r", "_s", "_cw", "_use_g"]


def _t(x: Column) -> Column:
    return F.try_divide(x - F.col("_lo"), F.col("_hi") - F.col("_lo"))


def _m() -> Column:
    return F.try_divide(F.col("_mid") - F.col("_lo"), F.col("_hi") - F.col("_lo"))


def fit_spline(df: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """One coefficient row per group for the spline of ``y`` on ``x``.

    Rows with a null x or y are ignored. The returned table carries the knots,
    the moments and the smoothing weight ``_s`` (the shrinkage).
    """
    pts = df.select(*group, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    knots = (pts.select(*group, "_x").distinct()
             .groupBy(*group)
             .agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
                  F.percentile(F.col("_x"), F.lit(0.5)).alias("_mid"), F.count(F.lit(1)).alias("_nd")))
    based = join_group_table(pts, knots, group)
    t = _t(F.col("_x"))
    based = based.withColumn("_tt", t).withColumn("_g", cubic_basis(F.col("_tt"), _m()))
    n = F.count(F.lit(1))
    sums = based.groupBy(*group).agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"), F.first("_mid").alias("_mid"),
        F.first("_nd").alias("_nd"), n.alias("_n"),
        F.avg("_tt").alias("_mt"), F.avg("_g").alias("_mg"), F.avg("_y").alias("_my"),
        (F.var_pop("_tt") * n).alias("_stt"), (F.covar_pop("_tt", "_g") * n).alias("_stg"),
        (F.covar_pop("_tt", "_y") * n).alias("_sty"), (F.var_pop("_g") * n).alias("_sgg"),
        (F.covar_pop("_g", "_y") * n).alias("_sgy"), (F.var_pop("_y") * n).alias("_syy"),
    )
    a = F.try_divide(F.col("_stg"), F.col("_stt"))
    b = F.try_divide(F.col("_sty"), F.col("_stt"))
    coefs = (sums.withColumn("_a", a).withColumn("_b", b)
             .withColumn("_w", F.col("_sgg") - F.col("_a") * F.col("_stg"))
             .withColumn("_c", F.col("_sgy") - F.col("_a") * F.col("_sty"))
             .withColumn("_qraw", F.try_divide(F.col("_c") * F.col("_c"), F.col("_w"))))
    use_g = ((F.col("_nd") >= 3) & (F.col("_n") > 3) & (F.col("_w") > 0)
             & F.col("_qraw").isNotNull() & (F.col("_qraw") != 0))
    coefs = (coefs.withColumn("_use_g", F.coalesce(use_g, F.lit(False)))
             .withColumn("_q", F.when(F.col("_use_g"), F.col("_qraw")).otherwise(F.lit(0.0)))
             .withColumn("_r", F.col("_syy") - F.coalesce(F.col("_b") * F.col("_sty"), F.lit(0.0)) - F.col("_q"))
             .withColumn("_s", F.when(F.col("_use_g"), F.greatest(
                 F.lit(0.0), 1 - F.try_divide(F.col("_r"), (F.col("_n") - 3) * F.col("_q")))).otherwise(F.lit(0.0)))
             .withColumn("_cw", F.when(F.col("_use_g"), F.try_divide(F.col("_c"), F.col("_w"))).otherwise(F.lit(0.0))))
    return coefs.select(*group, *COEF_COLUMNS)


def spline_value(x: Column) -> Column:
    """Fitted spline value at ``x`` on rows carrying their group's coefficients."""
    t = _t(x)
    dt = t - F.col("_mt")
    u = cubic_basis(t, _m()) - F.col("_mg") - F.col("_a") * dt
    linear = F.col("_my") + F.coalesce(F.col("_b") * dt, F.lit(0.0))
    return F.when(F.col("_nd") <= 1, F.col("_my")).when(
        F.col("_use_g"), linear + F.col("_s") * F.col("_cw") * u).otherwise(linear)


def spline_se(x: Column) -> Column:
    """Standard error of the fitted value at ``x``; null when it is undefined."""
    t = _t(x)
    dt = t - F.col("_mt")
    u = cubic_basis(t, _m()) - F.col("_mg") - F.col("_a") * dt
    s = F.col("_s")
    scale = F.try_divide(F.col("_r") + (1 - s) * (1 - s) * F.col("_q"), F.col("_n") - 2 - s)
    lever = (F.try_divide(F.lit(1.0), F.col("_n").cast("double")) + F.try_divide(dt * dt, F.col("_stt"))
             + F.when(F.col("_use_g"), F.try_divide(s * u * u, F.col("_w"))).otherwise(F.lit(0.0)))
    var = scale * lever
    return F.when((F.col("_nd") <= 1) | (F.col("_n") - 2 - s <= 0) | (var < 0), F.lit(None).cast("double")) \
        .otherwise(F.sqrt(var))


def predict_spline(df: DataFrame, coefs: DataFrame, group: list[str], x: str,
                   fitted: str = "fitted", se: str | None = None) -> DataFrame:
    """Attach the group's fitted value (and optionally its standard error) at ``x``."""
    joined = join_group_table(df, coefs, group)
    joined = joined.withColumn(fitted, spline_value(F.col(x).cast("double")))
    if se:
        joined = joined.withColumn(se, spline_se(F.col(x).cast("double")))
    return joined.drop(*COEF_COLUMNS)


def with_residuals(df: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """Fit the spline per group and add ``fitted``, ``residual`` and ``shrinkage``."""
    coefs = fit_spline(df, group, x, y)
    joined = join_group_table(df, coefs, group)
    joined = (joined.withColumn("fitted", spline_value(F.col(x).cast("double")))
              .withColumn("residual", F.col(y) - F.col("fitted"))
              .withColumn("shrinkage", F.col("_s")))
    return joined.drop(*COEF_COLUMNS)
