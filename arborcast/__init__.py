"""arborcast: urban tree growth analytics on Spark.

Locate inventory trees in administrative areas, prepare raster layers and
extract covariates from them, clean and profile diameter observations, fit
growth curves and per-species random forests, and produce per-tree forecasts
and gridded suitability maps under current and future climate.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, joins, aggregations and windows; see ``arborcast.plans`` for the
named jobs that chain them over a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
