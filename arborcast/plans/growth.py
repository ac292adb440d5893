"""Jobs over the training table: curves, trend flags, samples, increments and projections.

Where a job needs model predictions it takes them as ordinary columns; the
``stand_in_predictions`` helper supplies a closed-form predictor so the
forecasting arithmetic can run and be checked without trained forests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.config import YEAR_DAYS
from arborcast.operators import forecast, sampling, stats
from arborcast.plans.common import stage
from arborcast.plans.training import TRAINING_STEPS_SQL, TRAINING_TABLE_SQL, spline_sql, training_table, trees
from arborcast.session import join_group_table, materialize, work_dir
from arborcast.sources import load_readings
from arborcast.sources.tables import write_keyed


def stand_in_predictions(df: DataFrame) -> DataFrame:
    """Closed-form predictions: historic = dbh_cm, future = 1.05 * dbh_cm + days / 3650."""
    return df.withColumn("pred_hist", F.col("dbh_cm")) \
        .withColumn("pred_fut", 1.05 * F.col("dbh_cm") + F.col("days") / 3650.0)


def scenario_rows(pred: DataFrame) -> DataFrame:
    """Long form of per-row predictions: one row per tree and scenario."""
    hist = pred.select("species", F.lit("historic").alias("scenario"), "days", F.col("pred_hist").alias("pred"))
    fut = pred.select("species", F.lit("future").alias("scenario"), "days", F.col("pred_fut").alias("pred"))
    return hist.unionByName(fut)


def bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "bins", lambda: materialize(stats.binned_mean(training_table(spark, data_dir))))


def binned_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean diameter and row count per species and yearly age bin."""
    return bins(spark, data_dir).select("species", "bin", "mean_dbh", "n")


def inversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each species' extreme bin means fall with age."""
    return stats.inversion_flag(bins(spark, data_dir))


def tail_decline_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each species' smoothed bin curve drops steeply at the oldest bin."""
    flags = stats.tail_decline_flag(bins(spark, data_dir))
    species = training_table(spark, data_dir).select("species").distinct()
    return species.join(flags, "species", "left").select("species", "decrease_trend")


def growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species' smoothed diameter-by-age curve with a 95 % band on 80 ages."""
    return stats.growth_curve_points(training_table(spark, data_dir))


def sample_fraction(spark: SparkSession, data_dir: str, frac: float = 0.15, seed: int = 42) -> DataFrame:
    """Exactly round(frac * n) rows per species, drawn by seeded hash."""
    return sampling.sample_fraction(training_table(spark, data_dir), "species", frac, seed).select("record_id", "species")


def sample_cap(spark: SparkSession, data_dir: str, cap: int = 3000, seed: int = 42) -> DataFrame:
    """At most ``cap`` rows per species, drawn by seeded hash."""
    return sampling.sample_cap(training_table(spark, data_dir), "species", cap, seed).select("record_id", "species")


def anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "anchored", lambda: materialize(
        sampling.add_origin_anchors(training_table(spark, data_dir))))


def add_origin_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows plus a 15 % origin copy of each species at age and diameter zero."""
    return anchored(spark, data_dir).select("source_id", "species", "days", "dbh_cm", "is_anchor")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The anchored training table in a reproducible random order."""
    return sampling.shuffle_rows(anchored(spark, data_dir), seed).select("source_id", "is_anchor", "position")


def increments(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        pred = stand_in_predictions(training_table(spark, data_dir))
        return materialize(forecast.annual_increments(scenario_rows(pred), ["species", "scenario"], "days", "pred"))
    return stage(spark, data_dir, "increments", build)


def annual_increments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly levels and increments per species and scenario; written per species and scenario."""
    curve = increments(spark, data_dir)
    path = out_dir or work_dir(spark, "increments")
    write_keyed(curve, path, ["species", "scenario"])
    return spark.read.parquet(path).select("species", "scenario", F.col("year").cast("long"), "level", "increment")


def fill_zero_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean-diameter increments per species with zeros replaced by the non-zero mean."""
    yearly = training_table(spark, data_dir).withColumn("year", F.ceil(F.col("days") / YEAR_DAYS).cast("long")) \
        .groupBy("species", "year").agg(F.avg("dbh_cm").alias("level"))
    curve = forecast.clamped_increments(yearly, ["species"])
    return forecast.fill_zero_with_mean(curve, ["species"]).select("species", "year", "increment")


def scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        pred = stand_in_predictions(training_table(spark, data_dir))
        fut = increments(spark, data_dir).where(F.col("scenario") == "future").drop("scenario")
        return forecast.growth_schedule(pred, fut, "pred_fut")
    return stage(spark, data_dir, "schedule", build)


def growth_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tree's 20 yearly increments along its species' future curve."""
    return forecast.explode_schedule(scheduled(spark, data_dir))


def projected(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        sched = scheduled(spark, data_dir).where(F.col("dbh_cm") > 0)
        maxes = training_table(spark, data_dir).groupBy("species").agg(F.max("dbh_cm").alias("max_dbh"))
        rows = join_group_table(sched, maxes, ["species"]).withColumn("start_dbh", F.col("dbh_cm"))
        return materialize(forecast.project_growth(rows).drop("schedule"))
    return stage(spark, data_dir, "projected", build)


def project_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tree's diameter after 20 years, refusing increments that would reach the species maximum."""
    return projected(spark, data_dir).select("record_id", "species", "start_dbh", "max_dbh", "final_dbh",
                                             "years_at_max")


def bin_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.bin_mean_predictor(training_table(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the per-bin mean predictor per species: n, RMSE, MAE, R squared, CCC."""
    return stats.regression_metrics(bin_predicted(spark, data_dir), ["species"], "dbh_cm", "pred")


def error_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of prediction error per species and 5 cm diameter bin."""
    # The stand-in rounds the value scaled by ten, half away from zero, so a
    # float just under a decimal tie (15.0499...) rounds up as the decimal would.
    hist = F.round((F.col("dbh_cm") * 0.97 + 0.5) * 10) / 10
    rows = training_table(spark, data_dir).withColumn("_hist", hist)
    rows = rows.withColumn("error", F.col("dbh_cm") - F.col("_hist")) \
        .withColumn("bin", (F.ceil(F.col("dbh_cm") / 5) * 5).cast("long"))
    return stats.box_stats(rows, ["species", "bin"], "error")


def approx_dbh_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate diameter quartiles and 95th percentile per species over all inventory trees."""
    return stats.approx_quantiles(trees(spark, data_dir).select("species", "dbh_cm"), "species", "dbh_cm")


def approx_distinct_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trees and exact reading count per typed species."""
    readings = load_readings(spark, data_dir)
    key = F.concat_ws("\u0001", F.col("site_type"), F.col("site_no").cast("string"))
    return stats.approx_distinct(readings, "species_latin", key)




# Reference SQL (DuckDB) over the training table, used by the tests.
BINNED_MEAN_SQL = f"""
SELECT species, CAST(ceil(days / 365) * 365 AS BIGINT) AS bin, avg(dbh_cm) AS mean_dbh, count(*) AS n
FROM ({TRAINING_TABLE_SQL}) t WHERE ceil(days / 365) > 0 GROUP BY ALL
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS (SELECT *, avg(dbh_cm) OVER (PARTITION BY species, ceil(days / 365)) AS p
           FROM ({TRAINING_TABLE_SQL}) t)
SELECT species, count(*) AS n, sqrt(avg(pow(dbh_cm - p, 2))) AS rmse, avg(abs(dbh_cm - p)) AS mae,
       pow(corr(dbh_cm, p), 2) AS rsq,
       2 * covar_samp(dbh_cm, p) / (var_samp(dbh_cm) + var_samp(p) + pow(avg(dbh_cm) - avg(p), 2)) AS ccc
FROM p GROUP BY species
"""

SAMPLE_FRACTION_SQL = f"""
WITH r AS (
  SELECT record_id, species,
         row_number() OVER (PARTITION BY species ORDER BY md5('42|' || CAST(record_id AS VARCHAR)), record_id) AS rk,
         count(*) OVER (PARTITION BY species) AS n
  FROM ({TRAINING_TABLE_SQL}) t)
SELECT record_id, species FROM r WHERE rk <= round_even(0.15 * n, 0)
"""

SAMPLE_CAP_SQL = f"""
WITH r AS (
  SELECT record_id, species,
         row_number() OVER (PARTITION BY species ORDER BY md5('42|' || CAST(record_id AS VARCHAR)), record_id) AS rk
  FROM ({TRAINING_TABLE_SQL}) t)
SELECT record_id, species FROM r WHERE rk <= 3000
"""

ADD_ORIGIN_ANCHORS_SQL = f"""
SELECT record_id AS source_id, species, days, dbh_cm, false AS is_anchor FROM ({TRAINING_TABLE_SQL}) t
UNION ALL
SELECT record_id AS source_id, species, 0.0 AS days, 0.0 AS dbh_cm, true AS is_anchor FROM ({SAMPLE_FRACTION_SQL}) s
"""

SHUFFLE_ROWS_SQL = f"""
SELECT source_id, is_anchor,
       row_number() OVER (ORDER BY md5('42|' || CAST(source_id AS VARCHAR) || '|' || CAST(CAST(is_anchor AS INT) AS VARCHAR)),
                          source_id, is_anchor) AS position
FROM ({ADD_ORIGIN_ANCHORS_SQL}) a
"""

INVERSION_FLAG_SQL = f"""
WITH b AS ({BINNED_MEAN_SQL}),
e AS (SELECT *, min(mean_dbh) OVER (PARTITION BY species) AS mn, max(mean_dbh) OVER (PARTITION BY species) AS mx
      FROM b),
k AS (SELECT species, bin, mean_dbh, lag(mean_dbh) OVER (PARTITION BY species ORDER BY bin) AS prev
      FROM e WHERE mean_dbh = mn OR mean_dbh = mx)
SELECT species, coalesce(bool_and(mean_dbh < prev) FILTER (WHERE prev IS NOT NULL), true) AS minmax_dif
FROM k GROUP BY species
"""

ERROR_BY_BIN_SQL = f"""
WITH e AS (SELECT species, CAST(ceil(dbh_cm / 5) * 5 AS BIGINT) AS bin,
                  dbh_cm - round(dbh_cm * 0.97 + 0.5, 1) AS error
           FROM ({TRAINING_TABLE_SQL}) t),
q AS (SELECT species, bin, count(*) AS n, quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.5) AS median,
             quantile_cont(error, 0.75) AS q3 FROM e GROUP BY species, bin)
SELECT q.species, q.bin, any_value(q.n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(error) FILTER (WHERE error >= q1 - 1.5 * (q3 - q1)) AS lower,
       max(error) FILTER (WHERE error <= q3 + 1.5 * (q3 - q1)) AS upper,
       count(*) FILTER (WHERE error < q1 - 1.5 * (q3 - q1) OR error > q3 + 1.5 * (q3 - q1)) AS outliers
FROM e JOIN q USING (species, bin) GROUP BY q.species, q.bin
"""

GROWTH_CURVES_SQL = TRAINING_STEPS_SQL + f""",
{spline_sql("training", "c_")},
rng AS (SELECT species, min(days) AS x0, max(days) AS x1 FROM training GROUP BY species),
pts AS (SELECT species, p AS point, x0 + (p - 1) * (x1 - x0) / 79 AS days FROM rng, range(1, 81) r(p)),
gt AS (
  SELECT p.species, p.point, p.days, c.nd, c.n, c.mt, c.mg, c.my, c.stt, c.a, c.b, c.w, c.c, c.q, c.r, c.s, c.use_g,
         CASE WHEN k.hi > k.lo THEN (p.days - k.lo) / (k.hi - k.lo) END AS t,
         CASE WHEN k.hi > k.lo THEN (k.mid - k.lo) / (k.hi - k.lo) END AS m
  FROM pts p JOIN c_coef c USING (species) JOIN c_knots k USING (species)),
gu AS (
  SELECT *, pow(greatest(t, 0), 3) - pow(greatest(t - 1, 0), 3)
            - (pow(greatest(t - m, 0), 3) - pow(greatest(t - 1, 0), 3)) / (1 - m) - mg - a * (t - mt) AS u
  FROM gt),
f AS (
  SELECT species, point, days,
         CASE WHEN nd <= 1 THEN my WHEN use_g THEN my + b * (t - mt) + s * (c / w) * u
              ELSE my + b * (t - mt) END AS fit,
         CASE WHEN nd > 1 AND n - 2 - s > 0 THEN
           (r + (1 - s) * (1 - s) * q) / (n - 2 - s)
           * (1.0 / n + pow(t - mt, 2) / stt + CASE WHEN use_g THEN s * u * u / w ELSE 0 END) END AS v
  FROM gu)
SELECT species, point, days, fit, fit - 1.96 * sqrt(v) AS lower, fit + 1.96 * sqrt(v) AS upper FROM f
"""

ANNUAL_INCREMENTS_SQL = TRAINING_STEPS_SQL + f""",
pred AS (SELECT record_id, species, days, dbh_cm AS ph, 1.05 * dbh_cm + days / 3650 AS pf FROM training),
long AS (
  SELECT record_id, species || chr(31) || 'historic' AS species, ph AS dbh_cm, days FROM pred
  UNION ALL SELECT record_id, species || chr(31) || 'future' AS species, pf AS dbh_cm, days FROM pred),
{spline_sql("long", "a_")},
yr AS (SELECT species, CAST(ceil(days / 365) AS BIGINT) AS year, avg(fitted) AS mf FROM a_fit GROUP BY ALL),
years AS (SELECT species, unnest(range(0, max(year) + 1)) AS year FROM yr GROUP BY species),
gt AS (
  SELECT y.species, y.year, 365.0 * (y.year + 1) AS x, c.nd, c.mt, c.mg, c.my, c.a, c.b, c.w, c.c, c.s, c.use_g,
         CASE WHEN k.hi > k.lo THEN (365.0 * (y.year + 1) - k.lo) / (k.hi - k.lo) END AS t,
         CASE WHEN k.hi > k.lo THEN (k.mid - k.lo) / (k.hi - k.lo) END AS m
  FROM years y JOIN a_coef c USING (species) JOIN a_knots k USING (species)),
gu AS (
  SELECT *, pow(greatest(t, 0), 3) - pow(greatest(t - 1, 0), 3)
            - (pow(greatest(t - m, 0), 3) - pow(greatest(t - 1, 0), 3)) / (1 - m) - mg - a * (t - mt) AS u
  FROM gt),
lv AS (
  SELECT g.species, g.year,
         coalesce(y.mf, CASE WHEN g.nd <= 1 THEN g.my WHEN g.use_g THEN g.my + g.b * (g.t - g.mt) + g.s * (g.c / g.w) * g.u
                             ELSE g.my + g.b * (g.t - g.mt) END) AS level
  FROM gu g LEFT JOIN yr y USING (species, year)),
inc AS (
  SELECT *, CASE WHEN level - lag(level, 1, 0) OVER (PARTITION BY species ORDER BY year) > 1e-12 * greatest(abs(level), 1)
                 THEN level - lag(level, 1, 0) OVER (PARTITION BY species ORDER BY year) ELSE 0 END AS raw FROM lv),
filled AS (
  SELECT *, CASE WHEN raw = 0 THEN avg(raw) FILTER (WHERE raw <> 0) OVER (PARTITION BY species) ELSE raw END AS increment
  FROM inc)
SELECT split_part(species, chr(31), 1) AS species, split_part(species, chr(31), 2) AS scenario, year, level, increment
FROM filled
"""
