"""Raster algebra over cell tables.

A raster is a cell table ``(grid_id, band, ix, iy, value)`` plus a small grid
table with each tile's origin, resolution and size; an absent cell is no
data. Grid metadata (a handful of rows) is read on the driver as numbers;
cells never are. Resampling is an equi-join on integer cell keys: each target
cell lists the source cells it needs, joins them, and aggregates straight
after. Zonal statistics go through ``arborcast.operators.disc_blocks``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborcast.config import BIO_COLUMNS
from arborcast.operators.disc_blocks import DiscLayer, disc_values, reaches_grid
from arborcast.operators.discs import disc_shares
from arborcast.operators.grids import Grid
from arborcast.session import join_group_table


def tiles_of(grids: DataFrame, layer: str) -> list[dict]:
    """Metadata rows (as dicts) of a layer's tiles, in tile order."""
    rows = grids.where(F.col("layer") == layer).orderBy("tile").collect()
    return [r.asDict() for r in rows]


def common_grid(tiles: list[dict]) -> Grid:
    """The grid shared by a layer's tiles: their resolution, origin at the south-west-most corner."""
    res = float(tiles[0]["res"])
    x0 = min(float(t["x0"]) for t in tiles)
    y0 = min(float(t["y0"]) for t in tiles)
    nx = max(int(round((float(t["x0"]) - x0) / res)) + int(t["nx"]) for t in tiles)
    ny = max(int(round((float(t["y0"]) - y0) / res)) + int(t["ny"]) for t in tiles)
    return Grid(x0, y0, res, nx, ny)


def tile_offsets(grids: DataFrame, layer: str, grid: Grid) -> DataFrame:
    """Per tile: grid_id, tile, nodata and its origin on the common grid."""
    return grids.where(F.col("layer") == layer).select(
        "grid_id", "tile", "nodata", "x0", "y0", "res")


def on_common_grid(cells: DataFrame, grids: DataFrame, layer: str, grid: Grid) -> DataFrame:
    """A layer's cells re-indexed on ``grid``, each index rounded from the cell centre.

    Keeps ``tile`` and drops values equal to the tile's nodata value.
    """
    meta = tile_offsets(grids, layer, grid)
    joined = join_group_table(cells, meta, ["grid_id"])
    cix = F.round((F.col("x0") + (F.col("ix") + 0.5) * F.col("res") - grid.x0) / grid.res - 0.5).cast("long")
    ciy = F.round((F.col("y0") + (F.col("iy") + 0.5) * F.col("res") - grid.y0) / grid.res - 0.5).cast("long")
    present = F.col("nodata").isNull() | (F.col("value") != F.col("nodata"))
    return joined.where(present).select("tile", F.col("band").cast("long").alias("band"),
                                        cix.alias("ix"), ciy.alias("iy"), "value")


def merge_tiles(cells: DataFrame, grids: DataFrame, layer: str) -> tuple[DataFrame, Grid]:
    """Combine a layer's tiles; where tiles overlap, the lowest tile number wins."""
    grid = common_grid(tiles_of(grids, layer))
    placed = on_common_grid(cells, grids, layer, grid)
    merged = placed.groupBy("band", "ix", "iy").agg(F.min_by("value", "tile").alias("value"))
    return merged, grid


def mosaic_max(cells: DataFrame, grids: DataFrame, layer: str) -> tuple[DataFrame, Grid]:
    """Combine a layer's tiles by the per-cell maximum."""
    grid = common_grid(tiles_of(grids, layer))
    placed = on_common_grid(cells, grids, layer, grid)
    return placed.groupBy("band", "ix", "iy").agg(F.max("value").alias("value")), grid


def layer_cells(cells: DataFrame, grids: DataFrame, layer: str, combine: str = "first") -> tuple[DataFrame, Grid]:
    """A layer as one raster on its common grid: tiles merged by ``combine`` ('first' or 'max')."""
    return merge_tiles(cells, grids, layer) if combine == "first" else mosaic_max(cells, grids, layer)


def select_bands(cells: DataFrame, grids: DataFrame, layer: str, names: list[str] = BIO_COLUMNS) -> DataFrame:
    """Split a multi-band stack into named one-band layers: band k is ``names[k-1]``."""
    meta = grids.where(F.col("layer") == layer).select("grid_id", "tile")
    lookup = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("band"))
    picked = join_group_table(cells, meta, ["grid_id"])
    picked = picked.where((F.col("band") >= 1) & (F.col("band") <= len(names)))
    return picked.select(lookup.alias("name"), F.col("tile").cast("long").alias("tile"),
                         F.col("ix").cast("long").alias("ix"), F.col("iy").cast("long").alias("iy"), "value")


def crop(cells: DataFrame, grids: DataFrame, layer: str, box: tuple[float, float, float, float]) -> DataFrame:
    """Cells of every tile of ``layer`` inside ``box`` after snapping its edges to the tile's cell edges."""
    xmin, xmax, ymin, ymax = box
    meta = grids.where(F.col("layer") == layer).select("grid_id", "x0", "y0", "res")
    meta = (meta.withColumn("_ix0", F.round((F.lit(xmin) - F.col("x0")) / F.col("res")))
            .withColumn("_ix1", F.round((F.lit(xmax) - F.col("x0")) / F.col("res")))
            .withColumn("_iy0", F.round((F.lit(ymin) - F.col("y0")) / F.col("res")))
            .withColumn("_iy1", F.round((F.lit(ymax) - F.col("y0")) / F.col("res")))
            .select("grid_id", "_ix0", "_ix1", "_iy0", "_iy1"))
    joined = join_group_table(cells, meta, ["grid_id"])
    inside = ((F.col("ix") >= F.col("_ix0")) & (F.col("ix") + 1 <= F.col("_ix1"))
              & (F.col("iy") >= F.col("_iy0")) & (F.col("iy") + 1 <= F.col("_iy1")))
    return joined.where(inside).select(F.col("grid_id"), F.col("band").cast("long"), F.col("ix").cast("long"),
                                       F.col("iy").cast("long"), "value")


def reclassify(cells: DataFrame, grids: DataFrame, zero_layers=("clim_class", "soil_texture"),
               interval_layers: dict | None = None) -> DataFrame:
    """Set sentinel zeros and implausible ranges to missing and drop those cells."""
    interval_layers = interval_layers if interval_layers is not None else {"soil_compaction": (0.0, 70.0)}
    meta = grids.select("grid_id", "layer")
    tagged = join_group_table(cells, meta, ["grid_id"])
    missing = F.col("layer").isin(list(zero_layers)) & (F.col("value") == 0)
    for layer, (lo, hi) in interval_layers.items():
        missing = missing | ((F.col("layer") == layer) & F.col("value").between(lo, hi))
    return tagged.where(~missing).drop("layer")




def grid_cells(spark, grid: Grid) -> DataFrame:
    """All cells of ``grid`` with their centres, generated on the executors."""
    base = spark.range(grid.nx).withColumnRenamed("id", "ix")
    cells = base.withColumn("iy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(grid.ny - 1).cast("long"))))
    return cells.withColumn("cx", F.lit(grid.x0) + (F.col("ix") + 0.5) * grid.res) \
        .withColumn("cy", F.lit(grid.y0) + (F.col("iy") + 0.5) * grid.res)


def resample_bilinear(spark, source: DataFrame, src: Grid, target: Grid) -> DataFrame:
    """Bilinear regrid of a source (ix, iy, value), optionally with ``band``, onto ``target``.

    Each target centre takes the four source cells whose centres surround it;
    absent cells are left out and the remaining weights renormalised. A plane
    is reproduced exactly.
    """
    t = grid_cells(spark, target)
    fx = (F.col("cx") - src.x0) / src.res - 0.5
    fy = (F.col("cy") - src.y0) / src.res - 0.5
    t = t.withColumn("_i0", F.floor(fx)).withColumn("_j0", F.floor(fy)) \
        .withColumn("_wx", fx - F.floor(fx)).withColumn("_wy", fy - F.floor(fy))
    corners = F.array(*[F.struct((F.col("_i0") + di).alias("sx"), (F.col("_j0") + dj).alias("sy"),
                                 (F.abs(1 - di - F.col("_wx")) * F.abs(1 - dj - F.col("_wy"))).alias("w"))
                        for di in (0, 1) for dj in (0, 1)])
    spread = t.select("ix", "iy", F.explode(corners).alias("_c")).select(
        "ix", "iy", F.col("_c.sx").alias("sx"), F.col("_c.sy").alias("sy"), F.col("_c.w").alias("w"))
    bands = ["band"] if "band" in source.columns else []
    src_cells = source.select(*bands, F.col("ix").alias("sx"), F.col("iy").alias("sy"), "value")
    joined = spread.join(src_cells, ["sx", "sy"])
    agg = joined.groupBy(*bands, "ix", "iy").agg(F.sum(F.col("w") * F.col("value")).alias("_wv"),
                                                 F.sum("w").alias("_w"))
    return agg.where(F.col("_w") > 0).select(*bands, "ix", "iy", (F.col("_wv") / F.col("_w")).alias("value"))


def _centres_inside(index: str, origin: str, target_origin: float, target_res: float, count: int) -> Column:
    """Indexes along one axis of the target cells whose centre lies in the source cell ``index``."""
    low = F.col(origin) + F.col(index) * F.col("res")
    first = F.greatest(F.floor((low - target_origin) / target_res) - 1, F.lit(0).cast("long"))
    last = F.least(F.floor((low + F.col("res") - target_origin) / target_res) + 1, F.lit(count - 1).cast("long"))
    nearby = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    return F.filter(nearby, lambda i: F.floor(
        (F.lit(target_origin) + (i + 0.5) * target_res - F.col(origin)) / F.col("res")) == F.col(index))


def resample_nearest(cells: DataFrame, grids: DataFrame, layer: str, target: Grid, combine: str = "first") -> DataFrame:
    """Each target cell takes the source cell containing its centre, for every band.

    Each source cell lists the target centres it contains, tile by tile. Where
    tiles overlap, the lowest tile wins ('first') or the larger value ('max').
    """
    meta = grids.where(F.col("layer") == layer).select("grid_id", "tile", "x0", "y0", "res")
    placed = join_group_table(cells, meta, ["grid_id"]) \
        .withColumn("_tx", F.explode(_centres_inside("ix", "x0", target.x0, target.res, target.nx))) \
        .withColumn("_ty", F.explode(_centres_inside("iy", "y0", target.y0, target.res, target.ny)))
    value = F.min_by("value", "tile") if combine == "first" else F.max("value")
    return placed.groupBy(F.col("band").cast("long").alias("band"), F.col("_tx").alias("ix"), F.col("_ty").alias("iy")) \
        .agg(value.alias("value"))


def without_nodata(cells: DataFrame, grids: DataFrame, layer: str) -> DataFrame:
    """The layer's cells whose value isn't their grid's nodata value."""
    meta = grids.where(F.col("layer") == layer).select("grid_id", "nodata")
    present = F.col("nodata").isNull() | (F.col("value") != F.col("nodata"))
    return join_group_table(cells, meta, ["grid_id"]).where(present).drop("nodata")


# ---------------------------------------------------------------- discs

def disc_cells(points: DataFrame, grid: Grid, radius_m: float, key: str = "record_id",
               x: str = "x", y: str = "y") -> DataFrame:
    """(key, ix, iy, share) for every cell of ``grid`` a disc of ``radius_m`` round each point covers.

    ``share`` is the cell's area inside the disc over the cell's area, with
    local metres per degree on the WGS84 ellipsoid at the point's latitude;
    shares under 1e-12 are dropped. Points without coordinates give no rows.
    """
    at_once = max(1, int(200_000 / (2 * radius_m / (1e5 * grid.res) + 2) ** 2))

    def covered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                west, south, share = disc_shares(np.asarray(part["x"]), np.asarray(part["y"]), grid, radius_m)
                point, row, column = np.nonzero(share)
                ix, iy = west[point] + column, south[point] + row
                inside = (ix >= 0) & (ix < grid.nx) & (iy >= 0) & (iy < grid.ny)
                yield pa.RecordBatch.from_arrays(
                    [part[key].take(pa.array(point[inside])), pa.array(ix[inside]), pa.array(iy[inside]),
                     pa.array(share[point, row, column][inside])], [key, "ix", "iy", "share"])
    placed = points.select(key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    near = placed.where(F.col("x").isNotNull() & F.col("y").isNotNull() & reaches_grid("x", "y", grid, radius_m))
    return near.mapInArrow(covered, f"{key} {points.schema[key].dataType.simpleString()}, ix bigint, iy bigint, share double")


def _zonal(points: DataFrame, raster: DataFrame, grid: Grid, radius_m: float, kind: str, name: str, key: str) -> DataFrame:
    """One row per point with coordinates; null where the disc meets no data."""
    layer = DiscLayer(grid, radius_m, kind, (name,), raster.select("ix", "iy", F.array("value").alias("vals")))
    pts = points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(key, "x", "y")
    near = F.coalesce(reaches_grid("x", "y", grid, radius_m), F.lit(False))
    found = disc_values(pts.where(near), [layer], key)
    return found.unionByName(pts.where(~near).select(key, F.lit(None).cast(found.schema[name].dataType).alias(name)))


def zonal_mean(points: DataFrame, raster: DataFrame, grid: Grid, radius_m: float, key: str = "record_id") -> DataFrame:
    """Coverage-weighted mean of a one-band raster (ix, iy, value) over each point's disc."""
    return _zonal(points, raster, grid, radius_m, "numeric", "value", key)


def zonal_mode(points: DataFrame, raster: DataFrame, grid: Grid, radius_m: float, key: str = "record_id") -> DataFrame:
    """The class code with the largest covered area in each point's disc; ties
    (sums equal to 9 decimals) go to the larger code."""
    return _zonal(points, raster, grid, radius_m, "categorical", "code", key)
