"""Jobs that place trees in administrative areas and build the area of interest and map grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.config import DEFAULT_AOI_BOX, DEFAULT_AOI_COUNTRY, MAP_RES
from arborcast.operators import clean, geo
from arborcast.operators.raster import Grid, grid_cells
from arborcast.plans.common import stage
from arborcast.plans.training import trees
from arborcast.session import join_group_table, materialize, work_dir
from arborcast.sources import load_admin_areas
from arborcast.sources.tables import write_table

LOCATED_COLUMNS = ["record_id", "species", "dbh_cm", "days", "x", "y", "area_id", "country", "adm1", "adm2", "adm3"]


def harmonise_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both coordinates nulled when either is missing, with ``has_coords``."""
    return clean.harmonise_coords(trees(spark, data_dir).select("record_id", "x", "y")) \
        .select("record_id", "x", "y", "has_coords")


def dedupe_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tree: whether its coordinate pair repeats an earlier tree's, and the pair's group size."""
    return clean.flag_coord_duplicates(trees(spark, data_dir).select("record_id", "x", "y")) \
        .select("record_id", "duplicated", "group_size")


def locate_trees(trees_df: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep the first tree per coordinate pair, harmonise coordinates, and attach
    the smallest containing area's country and names; unlocated trees keep
    their row with null coordinates and names."""
    firsts = clean.dedupe_coords(trees_df)
    harmonised = clean.harmonise_coords(firsts).drop("has_coords")
    placed = geo.containing_polygon(harmonised, areas.select("area_id", "rings"))
    names = areas.select("area_id", "country", F.col("name_1").alias("adm1"), F.col("name_2").alias("adm2"),
                         F.col("name_3").alias("adm3"))
    located = join_group_table(placed, names, ["area_id"], "left")
    found = F.col("area_id").isNotNull()
    return located.withColumn("x", F.when(found, F.col("x"))).withColumn("y", F.when(found, F.col("y")))


def located(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "located", lambda: materialize(
        locate_trees(trees(spark, data_dir).select(LOCATED_COLUMNS[:6]), load_admin_areas(spark, data_dir)).select(*LOCATED_COLUMNS)))


def locate_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Located inventory: cleaned coordinates plus country and admin names; written as a table."""
    path = out_dir or work_dir(spark, "located")
    write_table(located(spark, data_dir), path)
    return spark.read.parquet(path)


def aoi_shapes(areas: DataFrame, names: list[str] | None = None, country: str = DEFAULT_AOI_COUNTRY,
               box: tuple[float, float, float, float] = DEFAULT_AOI_BOX) -> DataFrame:
    """Chosen areas clipped to ``box``: rings, even-odd area and extent of each piece.

    Areas are chosen by name (name_3, or name_2 where name_3 is null), or by
    country when no names are given.
    """
    label = F.coalesce(F.col("name_3"), F.col("name_2"))
    chosen = areas.where(label.isin(names)) if names else areas.where(F.col("country") == country)
    clipped = geo.clip_polygons(chosen, box)
    return clipped.where(F.col("area_deg2") > 0).select(
        "area_id", "name_1", "name_2", "name_3", "area_deg2", "xmin", "xmax", "ymin", "ymax",
        F.col("clipped").alias("rings"))


def aoi(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "aoi", lambda: materialize(aoi_shapes(load_admin_areas(spark, data_dir))))


def build_aoi(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The area of interest: chosen areas clipped to the study rectangle, written as polygons."""
    path = out_dir or work_dir(spark, "aoi")
    write_table(aoi(spark, data_dir), path)
    return spark.read.parquet(path).select("area_id", "name_1", "name_2", "name_3", "area_deg2",
                                           "xmin", "xmax", "ymin", "ymax")


def trees_near(points: DataFrame, shapes: DataFrame, d_m: float) -> DataFrame:
    """Points inside a shape (distance 0) or within ``d_m`` metres of a shape edge."""
    pts = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    inside = geo.containing_polygon(pts, shapes.select("area_id", "rings"), out="_in_id")
    near = geo.edges_within(inside, geo.polygon_edges(shapes.select("area_id", "rings")), d_m)
    dist = F.when(F.col("_in_id").isNotNull(), F.lit(0.0)).otherwise(F.col("nearest_edge_m"))
    return near.withColumn("nearest_m", dist).where(F.col("nearest_m").isNotNull())


def within_distance(spark: SparkSession, data_dir: str, d_m: float = 1000.0) -> DataFrame:
    """Trees inside the area of interest or within ``d_m`` metres of its edge."""
    pts = trees(spark, data_dir).select("record_id", "x", "y")
    return trees_near(pts, aoi(spark, data_dir), d_m).select("record_id", "nearest_m")


def grid_metadata(extent_row, res: float) -> dict:
    """Template grid numbers for an extent: origin, resolution and round(span / res) cells."""
    return {"x0": extent_row["xmin"], "y0": extent_row["ymin"], "res": res,
            "nx": int(round((extent_row["xmax"] - extent_row["xmin"]) / res)),
            "ny": int(round((extent_row["ymax"] - extent_row["ymin"]) / res))}


def cells_touching(shapes: DataFrame, cells: DataFrame, grid: dict) -> DataFrame:
    """(ix, iy, area_id) for cells whose centre lies in a shape or that a shape edge meets."""
    edges = geo.polygon_edges(shapes.select("area_id", "rings"))
    by_edge = geo.cells_touched_by_edges(edges, grid)
    centres = geo.containing_all(cells.select("ix", "iy", "cx", "cy"), shapes.select("area_id", "rings"),
                                 x="cx", y="cy")
    by_centre = centres.select("ix", "iy", F.explode("inside_ids").alias("area_id"))
    return by_edge.unionByName(by_centre)


def map_grid(spark: SparkSession, data_dir: str, res: float = MAP_RES) -> DataFrame:
    """Centres of the map cells touched by the area of interest, tagged by province."""
    def build():
        shapes = aoi(spark, data_dir)
        extent = shapes.agg(F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
                            F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax")).first()
        grid = grid_metadata(extent, res)
        cells = grid_cells(spark, Grid(**grid))
        touch = cells_touching(shapes, cells, grid).groupBy("ix", "iy").agg(F.min("area_id").alias("area_id"))
        tagged = touch.join(shapes.select("area_id", "name_1"), "area_id")
        return materialize(cells.select("ix", "iy", "cx", "cy").join(tagged, ["ix", "iy"])
                           .select("ix", "iy", "cx", "cy", "name_1"))
    return stage(spark, data_dir, f"grid-{res}", build)


def grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 m map cells inside or touched by the area of interest, with their province."""
    return map_grid(spark, data_dir)


def rasterize(points: DataFrame, shapes: DataFrame, value: str, res: float = MAP_RES,
              keys: tuple[str, ...] = ()) -> DataFrame:
    """Burn point values into a grid rebuilt over each province's own shapes; the
    point with the largest (iy, ix) wins a cell. ``keys`` (for example species)
    give separate layers over the same grids."""
    ext = shapes.groupBy("name_1").agg(F.min("xmin").alias("_x0"), F.max("xmax").alias("_x1"),
                                       F.min("ymin").alias("_y0"), F.max("ymax").alias("_y1"))
    ext = ext.withColumn("_nx", F.round((F.col("_x1") - F.col("_x0")) / res).cast("long")) \
        .withColumn("_ny", F.round((F.col("_y1") - F.col("_y0")) / res).cast("long"))
    placed = join_group_table(points, ext, ["name_1"])
    placed = placed.withColumn("_tx", F.floor((F.col("cx") - F.col("_x0")) / res)) \
        .withColumn("_ty", F.floor((F.col("cy") - F.col("_y0")) / res))
    placed = placed.where((F.col("_tx") >= 0) & (F.col("_tx") < F.col("_nx")) & (F.col("_ty") >= 0)
                          & (F.col("_ty") < F.col("_ny")))
    return placed.groupBy(*keys, "name_1", F.col("_tx").alias("ix"), F.col("_ty").alias("iy")).agg(
        F.max_by(F.col(value), F.struct("iy", "ix")).alias("value"))


def rasterize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map grid values (a cx + cy placeholder surface) burned into each province's own grid."""
    pts = map_grid(spark, data_dir).withColumn("value", F.col("cx") + F.col("cy"))
    out = rasterize(pts, aoi(spark, data_dir), "value")
    return out.select("name_1", F.col("ix").cast("long"), F.col("iy").cast("long"), "value")


# Reference SQL (DuckDB) for the coordinate checks, used by the tests.
TREE_COORDS_SQL = """
SELECT DISTINCT record_id, CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
       CASE WHEN isnan(y) THEN NULL ELSE y END AS y
FROM tree_inventory
"""

DEDUPE_COORDS_SQL = f"""
SELECT record_id, row_number() OVER (PARTITION BY x, y ORDER BY record_id) > 1 AS duplicated,
       count(*) OVER (PARTITION BY x, y) AS group_size
FROM ({TREE_COORDS_SQL}) t
"""

HARMONISE_COORDS_SQL = f"""
SELECT record_id, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y,
       x IS NOT NULL AND y IS NOT NULL AS has_coords
FROM ({TREE_COORDS_SQL}) t
"""
