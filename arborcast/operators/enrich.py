"""Covariate extraction: disc-weighted means and modes of many layers at once.

Every layer is first combined onto its own common grid and packed into one
row per cell holding all its bands. ``arborcast.operators.disc_blocks`` then
reads all layers round each point in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborcast.operators.disc_blocks import DiscLayer, disc_values
from arborcast.operators.raster import Grid, layer_cells

COARSE_RES = 0.0082  # layers coarser than this are read over 1 km discs, finer ones over 250 m


@dataclass(frozen=True)
class LayerSpec:
    """How one raster layer becomes covariate columns."""

    layer: str
    columns: tuple[str, ...]  # one output column per band, in band order
    kind: str = "numeric"  # numeric (weighted mean) or categorical (weighted mode)
    combine: str = "first"  # tile combination: first (lowest tile) or max
    valid_codes: tuple[int, ...] | None = None  # class codes kept; others are no data
    absent_range: tuple[float, float] | None = None  # values in this closed range are no data
    radius_m: float | None = None  # fixed disc radius; by resolution when None


def radius_for(grid: Grid, spec: LayerSpec) -> float:
    if spec.radius_m is not None:
        return spec.radius_m
    return 1000.0 if grid.res > COARSE_RES else 250.0


def pack_layer(cells: DataFrame, grids: DataFrame, spec: LayerSpec) -> DiscLayer:
    """Combine a layer's tiles, apply its no-data rules and pack its bands per cell."""
    merged, grid = layer_cells(cells, grids, spec.layer, spec.combine)
    v = F.col("value")
    if spec.valid_codes is not None:
        merged = merged.where(v.isin(list(spec.valid_codes)))
    if spec.absent_range is not None:
        merged = merged.where(~v.between(*spec.absent_range))
    nb = len(spec.columns)
    packed = merged.groupBy("ix", "iy").agg(F.map_from_entries(F.collect_list(F.struct("band", "value"))).alias("_m"))
    vals = F.transform(F.sequence(F.lit(1).cast("long"), F.lit(nb).cast("long")), lambda b: F.try_element_at("_m", b))
    return DiscLayer(grid, radius_for(grid, spec), spec.kind, spec.columns, packed.select("ix", "iy", vals.alias("vals")))


def extract_covariates(points: DataFrame, cells: DataFrame, grids: DataFrame, specs: list[LayerSpec],
                       key: str = "record_id") -> DataFrame:
    """One row per point with a covariate column per layer band (null without data)."""
    return disc_values(points, [pack_layer(cells, grids, s) for s in specs], key)
