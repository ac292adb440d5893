"""Jobs over the raster layers: preparation steps, zonal statistics and tree covariates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.config import BIO_COLUMNS, CLIMATE_LABELS, SOIL_LABELS, URBAN_LABELS, URBAN_WATER_CODES, \
    VALID_CLASS_CODES
from arborcast.functions.geo import metres_per_degree_lat, metres_per_degree_lon
from arborcast.operators import geo, raster, stats
from arborcast.operators.enrich import LayerSpec, extract_covariates
from arborcast.operators.raster import Grid
from arborcast.plans.common import stage
from arborcast.plans.spatial import aoi, located
from arborcast.plans.training import places
from arborcast.session import join_group_table, materialize, work_dir
from arborcast.sources import load_raster_cells, load_raster_grids
from arborcast.sources.tables import write_raster, write_table

ENRICHED_COLUMNS = ["record_id", *BIO_COLUMNS, "population", "soil_compaction", "climate_class", "soil_texture",
                    "urban_zone"]
CLASS_COLUMNS = ["climate_class", "soil_texture", "urban_zone"]

HISTORIC_LAYERS = [
    LayerSpec("clim_hist", tuple(BIO_COLUMNS)),
    LayerSpec("population", ("population",)),
    LayerSpec("soil_compaction", ("soil_compaction",), absent_range=(0.0, 70.0)),
    LayerSpec("clim_class", ("climate_class",), kind="categorical", valid_codes=tuple(VALID_CLASS_CODES["clim_class"])),
    LayerSpec("soil_texture", ("soil_texture",), kind="categorical",
              valid_codes=tuple(VALID_CLASS_CODES["soil_texture"])),
    LayerSpec("urban_zone", ("urban_zone",), kind="categorical", combine="max",
              valid_codes=tuple(VALID_CLASS_CODES["urban_zone"])),
]
FUTURE_CLIMATE = LayerSpec("clim_fut", tuple(BIO_COLUMNS), radius_m=1000.0)


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "cells", lambda: materialize(load_raster_cells(spark, data_dir)))


def grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raster_grids(spark, data_dir)


def aoi_box(spark: SparkSession, data_dir: str, margin_m: float = 0.0) -> tuple[float, float, float, float]:
    """Extent of the area of interest (xmin, xmax, ymin, ymax), widened by ``margin_m`` metres on every side."""
    extent = aoi(spark, data_dir).agg(F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
                                      F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"))
    middle = (F.col("ymin") + F.col("ymax")) / 2
    dx, dy = margin_m / metres_per_degree_lon(middle), margin_m / metres_per_degree_lat(middle)
    return tuple(extent.select(F.col("xmin") - dx, F.col("xmax") + dx, F.col("ymin") - dy, F.col("ymax") + dy).first())


def aoi_template(spark: SparkSession, data_dir: str, res: float) -> Grid:
    """Template grid over the area of interest: round(span / res) cells from its south-west corner."""
    xmin, xmax, ymin, ymax = aoi_box(spark, data_dir)
    return Grid(xmin, ymin, res, int(round((xmax - xmin) / res)), int(round((ymax - ymin) / res)))


def select_bands(spark: SparkSession, data_dir: str, layer: str = "clim_hist") -> DataFrame:
    """A 19-band climate stack split into named bio_k layers."""
    return raster.select_bands(cells(spark, data_dir), grids(spark, data_dir), layer)


def crop_cells(spark: SparkSession, data_dir: str, layer: str = "clim_hist",
               box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Cells of a layer inside a box snapped to its cell edges (default: the AOI extent)."""
    return raster.crop(cells(spark, data_dir), grids(spark, data_dir), layer, box or aoi_box(spark, data_dir))


def masked(cells_df: DataFrame, grids_df: DataFrame, shapes: DataFrame, layer: str, margin_m: float = 0.0) -> DataFrame:
    """Cells of every tile of ``layer`` that a shape touches or comes within ``margin_m`` metres of."""
    meta = grids_df.where(F.col("layer") == layer).select("grid_id", "x0", "y0", "res")
    places = join_group_table(cells_df.select("grid_id", "ix", "iy").distinct(), meta, ["grid_id"]).select(
        "grid_id", "ix", "iy", "res", (F.col("x0") + F.col("ix") * F.col("res")).alias("left"),
        (F.col("y0") + F.col("iy") * F.col("res")).alias("bottom"))
    max_res = meta.agg(F.max("res")).first()[0]
    near = geo.cells_near(places, shapes.select("area_id", "rings"), margin_m, max_res)
    return cells_df.join(near, ["grid_id", "ix", "iy"], "left_semi")


def mask_cells(spark: SparkSession, data_dir: str, layer: str = "clim_hist") -> DataFrame:
    """Cells of a layer touched by the area of interest."""
    out = masked(cells(spark, data_dir), grids(spark, data_dir), aoi(spark, data_dir), layer)
    return out.select("grid_id", F.col("band").cast("long"), F.col("ix").cast("long"), F.col("iy").cast("long"),
                      "value")


def reclassify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All layers with sentinel zeros and implausible compaction values removed."""
    out = raster.reclassify(cells(spark, data_dir), grids(spark, data_dir))
    return out.select("grid_id", F.col("band").cast("long"), F.col("ix").cast("long"), F.col("iy").cast("long"),
                      "value")


def merge_tiles(spark: SparkSession, data_dir: str, layer: str = "population") -> DataFrame:
    """A layer's tiles merged on a common grid, the first tile winning overlaps."""
    merged, _ = raster.merge_tiles(cells(spark, data_dir), grids(spark, data_dir), layer)
    return merged.select("band", "ix", "iy", "value")


def mosaic_max(spark: SparkSession, data_dir: str, layer: str = "urban_zone") -> DataFrame:
    """A layer's tiles combined by the larger value in each cell."""
    merged, _ = raster.mosaic_max(cells(spark, data_dir), grids(spark, data_dir), layer)
    return merged.select("band", "ix", "iy", "value")


def resample_bilinear(spark: SparkSession, data_dir: str, layer: str = "clim_hist", band: int = 1,
                      target: Grid | None = None) -> DataFrame:
    """A continuous layer band regridded by bilinear interpolation (default target: AOI at 0.002245 deg)."""
    merged, src = raster.merge_tiles(cells(spark, data_dir), grids(spark, data_dir), layer)
    source = merged.where(F.col("band") == band).drop("band")
    tgt = target or aoi_template(spark, data_dir, 0.002245)
    return raster.resample_bilinear(spark, source, src, tgt)


def resample_nearest(spark: SparkSession, data_dir: str, layer: str = "clim_class",
                     target: Grid | None = None) -> DataFrame:
    """A class layer regridded by nearest cell (default target: AOI at 0.002245 deg)."""
    tgt = target or aoi_template(spark, data_dir, 0.002245)
    source = cells(spark, data_dir).where(F.col("band") == 1)
    return raster.resample_nearest(source, grids(spark, data_dir), layer, tgt).select("ix", "iy", "value")


def grid_by_id(grids_df: DataFrame, grid_id: int | None) -> Grid:
    rows = grids_df.orderBy("grid_id").collect()
    row = rows[0] if grid_id is None else next(r for r in rows if r["grid_id"] == grid_id)
    return Grid(float(row["x0"]), float(row["y0"]), float(row["res"]), int(row["nx"]), int(row["ny"]))


def buffer_cells(spark: SparkSession, data_dir: str, grid_id: int | None = None, radius_m: float = 250.0) -> DataFrame:
    """Cells a disc round each tree covers and the covered share of each (default: the first grid)."""
    grid = grid_by_id(grids(spark, data_dir), grid_id)
    return raster.disc_cells(places(spark, data_dir), grid, radius_m)


def zonal_mean(spark: SparkSession, data_dir: str, layer: str = "clim_hist", band: int = 1,
               radius_m: float = 1000.0) -> DataFrame:
    """Area-weighted mean of a layer band over a disc round each tree."""
    merged, grid = raster.merge_tiles(cells(spark, data_dir), grids(spark, data_dir), layer)
    return raster.zonal_mean(places(spark, data_dir), merged.where(F.col("band") == band), grid, radius_m)


def zonal_mode(spark: SparkSession, data_dir: str, layer: str = "urban_zone", radius_m: float = 250.0) -> DataFrame:
    """Class code covering most of a disc round each tree (tiles combined by the larger code)."""
    merged, grid = raster.mosaic_max(cells(spark, data_dir), grids(spark, data_dir), layer)
    return raster.zonal_mode(places(spark, data_dir), merged.where(F.col("band") == 1), grid, radius_m)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        pts = located(spark, data_dir).where(F.col("area_id").isNotNull() & F.col("x").isNotNull())
        return materialize(extract_covariates(pts.select("record_id", "x", "y"), cells(spark, data_dir),
                                              grids(spark, data_dir), HISTORIC_LAYERS))
    return stage(spark, data_dir, "enriched", build)


def enrich_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Located trees with climate, population, soil and urban-zone covariates; written as a table."""
    path = out_dir or work_dir(spark, "enriched")
    write_table(enriched(spark, data_dir).select(*ENRICHED_COLUMNS), path)
    return spark.read.parquet(path)


def future_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        pts = located(spark, data_dir).join(enriched(spark, data_dir).select("record_id"), "record_id")
        return materialize(extract_covariates(pts.select("record_id", "x", "y"), cells(spark, data_dir),
                                              grids(spark, data_dir), [FUTURE_CLIMATE]))
    return stage(spark, data_dir, "future", build)


def swap_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched tree's climate covariates under the future scenario (1 km disc means)."""
    return future_climate(spark, data_dir).select("record_id", *BIO_COLUMNS)


def no_nulls(cols: list):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.isnotnull(c)
    return cond


def align_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees whose covariates are complete under both historic and future climate."""
    hist = enriched(spark, data_dir)
    hist_ok = hist.where(no_nulls(ENRICHED_COLUMNS)).select("record_id")
    fut = future_climate(spark, data_dir)
    fut_ok = fut.where(no_nulls(["record_id", *BIO_COLUMNS])).select("record_id")
    return hist_ok.join(fut_ok, "record_id", "left_semi")


def recode(df: DataFrame, mapping: str = "training") -> DataFrame:
    """Add climate_envelope, soil_label and urban_label from the class codes."""
    def lookup(col, table):
        m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k).cast("long"), F.lit(v))])
        return F.try_element_at(m, F.col(col).cast("long"))

    urban = dict(URBAN_LABELS)
    if mapping == "training":
        urban.update({c: "Water" for c in URBAN_WATER_CODES})
    return (df.withColumn("climate_envelope", lookup("climate_class", CLIMATE_LABELS))
            .withColumn("soil_label", lookup("soil_texture", SOIL_LABELS))
            .withColumn("urban_label", lookup("urban_zone", urban)))


def recode_classes(spark: SparkSession, data_dir: str, mapping: str = "training") -> DataFrame:
    """Class codes of the enriched trees turned into labels ('training' or 'map' mapping)."""
    return recode(enriched(spark, data_dir), mapping).select("record_id", "climate_envelope", "soil_label",
                                                             "urban_label")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, species, labels) of the enriched trees without a missing value in any column."""
    def complete(rows: DataFrame) -> DataFrame:
        strings = [name for name, kind in rows.dtypes if kind == "string"]
        return rows.where(no_nulls([c for c in rows.columns if c not in strings]) & no_nulls([F.nullif(F.col(c), F.lit("NA")) for c in strings]))

    def build():
        covariates = complete(recode(enriched(spark, data_dir), "training")).select("record_id", "climate_envelope", "soil_label", "urban_label")
        trees = complete(located(spark, data_dir).select("record_id", "species", "dbh_cm", "days")).select("record_id", "species")
        return materialize(covariates.join(trees, "record_id"))
    return stage(spark, data_dir, "complete", build)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched, labelled trees with no missing value in any column."""
    return complete_rows(spark, data_dir).select("record_id", "species")


CATEGORY_COLUMNS = ["species", "climate_envelope", "soil_label", "urban_label"]


def describe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts, shares and cumulative shares of each class column of the complete rows."""
    return stats.describe_categories(complete_rows(spark, data_dir), CATEGORY_COLUMNS)


def association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramer's V for the three pairs of class label columns."""
    rows = complete_rows(spark, data_dir)
    pairs = [("climate_envelope", "soil_label"), ("climate_envelope", "urban_label"), ("soil_label", "urban_label")]
    out = None
    for a, b in pairs:
        part = stats.association(rows, a, b)
        out = part if out is None else out.unionByName(part)
    return out


def profile_rows(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    return enriched(spark, data_dir).join(located(spark, data_dir).select("record_id", *extra), "record_id")


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of every numeric column of the enriched trees."""
    rows = profile_rows(spark, data_dir, ["dbh_cm", "days", "x", "y"])
    return stats.histograms(rows, stats.numeric_columns(rows, exclude=("record_id",)), bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns over complete enriched trees."""
    rows = profile_rows(spark, data_dir, ["dbh_cm", "days"])
    cols = stats.numeric_columns(rows, exclude=("record_id",))
    return stats.correlation_matrix(rows.where(no_nulls(rows.columns)), cols)


# ---------------------------------------------------------------- layer preparation

@dataclass(frozen=True)
class PrepSpec:
    """How one raw layer is brought onto its template grid over the area of interest."""

    layer: str
    res: float | None  # template resolution in degrees; None keeps the layer's own grid
    method: str = "nearest"  # bilinear or nearest
    margin_m: float = 1000.0  # cells this far from the area are kept, so discs round trees at its edge stay whole
    combine: str = "first"  # value of overlapping tiles: first (lowest tile) or max
    zero_missing: bool = False  # value 0 is a sentinel for no data
    absent_range: tuple[float, float] | None = None  # values in this closed range are implausible


# Template resolutions, resampling methods and margins of the raw layers.
PREP_SPECS = [
    PrepSpec("clim_hist", 0.008333333, "bilinear", margin_m=11000.0),
    PrepSpec("clim_fut", None, margin_m=0.0),
    PrepSpec("clim_class", 0.008333333, zero_missing=True),
    PrepSpec("population", 0.002245, "bilinear"),
    PrepSpec("urban_zone", 0.0008983, combine="max"),
    PrepSpec("soil_texture", 0.002245, zero_missing=True),
    PrepSpec("soil_compaction", 0.002245, "bilinear", absent_range=(0.0, 70.0)),
]


def prepare_layer(spark: SparkSession, cells_df: DataFrame, grids_df: DataFrame, shapes: DataFrame,
                  box: tuple[float, float, float, float], spec: PrepSpec) -> tuple[DataFrame, Grid]:
    """One layer cut to ``box`` and to the shapes with their margin, regridded and reclassified.

    The template grid starts at the south-west corner of ``box``.
    """
    present = raster.without_nodata(cells_df, grids_df, spec.layer)
    kept = materialize(masked(raster.crop(present, grids_df, spec.layer, box), grids_df, shapes, spec.layer, spec.margin_m))
    xmin, xmax, ymin, ymax = box
    if spec.res is None:
        target = raster.common_grid(raster.tiles_of(grids_df, spec.layer))
        out = kept
    else:
        target = Grid(xmin, ymin, spec.res, int(round((xmax - xmin) / spec.res)), int(round((ymax - ymin) / spec.res)))
        if spec.method == "bilinear":
            source, grid = raster.merge_tiles(kept, grids_df, spec.layer)
            out = raster.resample_bilinear(spark, source, grid, target)
        else:
            out = raster.resample_nearest(kept, grids_df, spec.layer, target, spec.combine)
    v = F.col("value")
    if spec.zero_missing:
        out = out.where(v != 0)
    if spec.absent_range is not None:
        out = out.where(~v.between(*spec.absent_range))
    return out.select(F.lit(spec.layer).alias("layer"), "band", "ix", "iy", "value"), target


def prepared_layers(spark: SparkSession, data_dir: str, specs: list[PrepSpec] = PREP_SPECS) -> tuple[DataFrame,
                                                                                                     DataFrame]:
    """All layers on their template grids: the cell table and the grid table."""
    parts, metas = [], []
    for spec in specs:
        out, grid = prepare_layer(spark, cells(spark, data_dir), grids(spark, data_dir), aoi(spark, data_dir),
                                  aoi_box(spark, data_dir, spec.margin_m), spec)
        parts.append(out)
        metas.append((spec.layer, grid.x0, grid.y0, grid.res, grid.nx, grid.ny))
    grid_table = spark.createDataFrame(metas, "layer string, x0 double, y0 double, res double, nx int, ny int")
    return reduce(DataFrame.unionByName, parts), grid_table


def prepare_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw layer cut to the area of interest with its margin and put on its template grid; written per layer."""
    path = out_dir or work_dir(spark, "layers")
    cells_out, grid_table = prepared_layers(spark, data_dir)
    write_raster(cells_out, grid_table, path, ["layer"])
    return spark.read.parquet(f"{path}/cells").select("layer", F.col("band").cast("long"), F.col("ix").cast("long"),
                                                     F.col("iy").cast("long"), "value")
