"""Jobs that clean the inventory into the model training table (one per step).

Each job takes a session and the folder of input tables and returns a
DataFrame; the job named after the full table also writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.operators import clean
from arborcast.operators.spline import with_residuals
from arborcast.plans.common import stage
from arborcast.session import materialize, work_dir
from arborcast.sources import load_trees
from arborcast.sources.tables import write_table


def trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory trees, one per record_id, written once per session."""
    return stage(spark, data_dir, "trees", lambda: materialize(load_trees(spark, data_dir)))


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, x, y) of the inventory trees, for jobs that need nothing else of them."""
    return stage(spark, data_dir, "places", lambda: materialize(load_trees(spark, data_dir, ["record_id", "x", "y"])))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training table (record_id, species, dbh_cm, days)."""
    return stage(spark, data_dir, "training", lambda: clean.build_training_table(trees(spark, data_dir)))


def plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "plausible",
                 lambda: materialize(clean.filter_plausible(trees(spark, data_dir)
                                                            .select("record_id", "species", "dbh_cm", "days"))))


def spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "spread", lambda: materialize(
        clean.filter_group_spread(plausible(spark, data_dir).where(F.col("species").isNotNull()))))


def zscored(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "zscore", lambda: clean.trim_zscore(spread(spark, data_dir)))


def residual_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "residuals", lambda: materialize(clean.trim_residuals(zscored(spark, data_dir))))


def filter_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees with rounded diameters, implausible plantings and tiny trees dropped, nursery age added."""
    return plausible(spark, data_dir).select("record_id", "species", "dbh_cm", "days")


def filter_species_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of species whose diameters and ages vary enough to fit a curve."""
    return spread(spark, data_dir).select("record_id", "species")


def trim_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving the diameter then age z-score trims."""
    return zscored(spark, data_dir).select("record_id", "species")


def trim_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving the spline residual trim."""
    return residual_trimmed(spark, data_dir).select("record_id", "species")


def filter_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of well-sampled species named by genus and epithet."""
    return clean.filter_species_names(residual_trimmed(spark, data_dir)).select("record_id", "species")


def build_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the inventory into the training table, write it and return it."""
    path = out_dir or work_dir(spark, "training-table")
    write_table(training_table(spark, data_dir), path)
    return spark.read.parquet(path)


def fit_growth_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row fitted value, residual and shrinkage of each species' growth spline."""
    fitted = with_residuals(training_table(spark, data_dir), ["species"], "days", "dbh_cm")
    return fitted.select("record_id", "species", "fitted", "residual", "shrinkage")


# Reference SQL (DuckDB) for the training table and each of its steps, used by the tests.


def spline_sql(src: str, prefix: str) -> str:
    """CTEs fitting the three-knot penalised spline of dbh_cm on days per species of ``src``.

    The last CTE, ``<prefix>fit``, holds record_id, species, dbh_cm, days, fitted and s.
    """
    p = prefix
    return f"""
{p}knots AS (
  SELECT species, min(days) AS lo, max(days) AS hi, median(days) AS mid, count(*) AS nd
  FROM (SELECT DISTINCT species, days FROM {src}) GROUP BY species),
{p}bt AS (
  SELECT b.*, k.nd, CASE WHEN k.hi > k.lo THEN (b.days - k.lo) / (k.hi - k.lo) END AS t,
         CASE WHEN k.hi > k.lo THEN (k.mid - k.lo) / (k.hi - k.lo) END AS m
  FROM {src} b JOIN {p}knots k USING (species)),
{p}bg AS (
  SELECT *, pow(greatest(t, 0), 3) - pow(greatest(t - 1, 0), 3)
            - (pow(greatest(t - m, 0), 3) - pow(greatest(t - 1, 0), 3)) / (1 - m) AS g FROM {p}bt),
{p}sums AS (
  SELECT species, any_value(nd) AS nd, count(*) AS n, avg(t) AS mt, avg(g) AS mg, avg(dbh_cm) AS my,
         var_pop(t) * count(*) AS stt, covar_pop(t, g) * count(*) AS stg, covar_pop(t, dbh_cm) * count(*) AS sty,
         var_pop(g) * count(*) AS sgg, covar_pop(g, dbh_cm) * count(*) AS sgy, var_pop(dbh_cm) * count(*) AS syy
  FROM {p}bg GROUP BY species),
{p}c1 AS (
  SELECT *, CASE WHEN stt > 0 THEN stg / stt END AS a, CASE WHEN stt > 0 THEN sty / stt END AS b FROM {p}sums),
{p}c2 AS (SELECT *, sgg - a * stg AS w, sgy - a * sty AS c FROM {p}c1),
{p}c3 AS (SELECT *, (nd >= 3 AND n > 3 AND w > 0 AND c <> 0) AS use_g FROM {p}c2),
{p}c4 AS (SELECT *, CASE WHEN use_g THEN c * c / w ELSE 0 END AS q FROM {p}c3),
{p}c5 AS (SELECT *, syy - coalesce(b * sty, 0) - q AS r FROM {p}c4),
{p}coef AS (
  SELECT *, CASE WHEN use_g THEN greatest(0, 1 - r / ((n - 3) * q)) ELSE 0 END AS s FROM {p}c5),
{p}fit AS (
  SELECT g.record_id, g.species, g.dbh_cm, g.days, c.s,
         CASE WHEN c.nd <= 1 THEN c.my
              WHEN c.use_g THEN c.my + c.b * (g.t - c.mt) + c.s * (c.c / c.w) * (g.g - c.mg - c.a * (g.t - c.mt))
              ELSE c.my + c.b * (g.t - c.mt) END AS fitted
  FROM {p}bg g JOIN {p}coef c USING (species))"""


TRAINING_STEPS_SQL = f"""
WITH trees AS (
  SELECT record_id, any_value(species) AS species,
         any_value(CASE WHEN isnan(dbh_cm) THEN NULL ELSE dbh_cm END) AS dbh_cm,
         any_value(CASE WHEN isnan(days) THEN NULL ELSE days END) AS days
  FROM tree_inventory GROUP BY record_id),
base AS (
  SELECT record_id, species, round_even(dbh_cm, 1) AS dbh_cm, days FROM trees
  WHERE dbh_cm IS NOT NULL AND days IS NOT NULL),
plaus AS (
  SELECT record_id, species, dbh_cm, days + 2920 AS days FROM base
  WHERE NOT (days = 0 AND dbh_cm > 5) AND dbh_cm >= 3),
spread AS (
  SELECT * FROM plaus WHERE species IN (
    SELECT species FROM plaus GROUP BY species
    HAVING stddev_samp(dbh_cm) > 0.3 AND stddev_samp(days) > 400)),
z1 AS (
  SELECT s.record_id, s.species, s.dbh_cm, s.days FROM spread s JOIN (
    SELECT species, avg(dbh_cm) AS mu, stddev_samp(dbh_cm) AS sd FROM spread GROUP BY species) st
  USING (species) WHERE st.sd > 0 AND abs(s.dbh_cm - st.mu) / st.sd < 4),
z2 AS (
  SELECT s.record_id, s.species, s.dbh_cm, s.days FROM z1 s JOIN (
    SELECT species, avg(days) AS mu, stddev_samp(days) AS sd FROM z1 GROUP BY species) st
  USING (species) WHERE st.sd > 0 AND abs(s.days - st.mu) / st.sd < 4),
sized AS (SELECT *, count(*) OVER (PARTITION BY species) AS n_rows FROM z2),
big AS (SELECT record_id, species, dbh_cm, days FROM sized WHERE n_rows >= 50),
{spline_sql("big", "r_")},
res AS (SELECT *, dbh_cm - fitted AS residual FROM r_fit),
kept_big AS (
  SELECT r.record_id, r.species, r.dbh_cm, r.days FROM res r JOIN (
    SELECT species, stddev_samp(residual) AS sdr FROM res GROUP BY species) sd USING (species)
  WHERE abs(r.residual) < 3 * sd.sdr),
trimmed AS (
  SELECT * FROM kept_big
  UNION ALL SELECT record_id, species, dbh_cm, days FROM sized WHERE n_rows < 50),
named AS (SELECT * FROM trimmed WHERE len(regexp_extract_all(species, '\\S+')) >= 2),
training AS (
  SELECT record_id, species, dbh_cm, days FROM named WHERE species IN (
    SELECT species FROM named GROUP BY species HAVING count(*) >= 100))"""

TRAINING_TABLE_SQL = TRAINING_STEPS_SQL + "\nSELECT record_id, species, dbh_cm, days FROM training\n"
FILTER_PLAUSIBLE_SQL = TRAINING_STEPS_SQL + "\nSELECT record_id, species, dbh_cm, days FROM plaus\n"
FILTER_SPECIES_SPREAD_SQL = TRAINING_STEPS_SQL + "\nSELECT record_id, species FROM spread\n"
TRIM_ZSCORE_SQL = TRAINING_STEPS_SQL + "\nSELECT record_id, species FROM z2\n"
TRIM_RESIDUALS_SQL = TRAINING_STEPS_SQL + "\nSELECT record_id, species FROM trimmed\n"
FILTER_SPECIES_NAMES_SQL = TRAINING_STEPS_SQL + "\nSELECT record_id, species FROM training\n"
FIT_GROWTH_SPLINE_SQL = TRAINING_STEPS_SQL + f""",
{spline_sql("training", "f_")}
SELECT record_id, species, fitted, dbh_cm - fitted AS residual, s AS shrinkage FROM f_fit
"""
