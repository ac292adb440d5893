"""Maps of where future climate favours a species, from a closed-form predictor instead of trained forests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborcast.config import YEAR_DAYS
from arborcast.operators import geo
from arborcast.operators.links import linked_groups
from arborcast.plans.common import stage
from arborcast.plans.products import map_covariates
from arborcast.plans.scorecard import gated, joint_minmax
from arborcast.plans.spatial import aoi, rasterize
from arborcast.plans.training import training_table
from arborcast.session import join_group_table, materialize, work_dir
from arborcast.sources import load_admin_areas
from arborcast.sources.tables import write_keyed, write_table


def formula_diameter(age: Column, prefix: str = "") -> Column:
    """Diameter from age, summer share of the rain, mean temperature and soil compaction."""
    rain = F.try_divide(F.col(f"{prefix}bio_18"), F.col(f"{prefix}bio_12"))
    return age / YEAR_DAYS * rain + F.col(f"{prefix}bio_1") / 20 + F.col("soil_compaction") / 10


def mapped_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and future diameter and their scaled difference at every valid map point of each selected species."""
    def build():
        selected = gated(spark, data_dir).where("status = 'selected'").select("species")
        ages = training_table(spark, data_dir).join(selected, "species", "left_semi").groupBy("species").agg(
            F.bround(F.avg("days")).alias("age")).orderBy("species").collect()
        # Every species is mapped at every point; the list has one entry per selected species.
        species = F.array(*[F.struct(F.lit(r.species).alias("species"), F.lit(r.age).alias("age")) for r in ages]) \
            .cast("array<struct<species:string,age:double>>")
        points = map_covariates(spark, data_dir).select("*", F.inline(species))
        values = points.select("species", "name_1", "ix", "iy", "cx", "cy", formula_diameter(F.col("age")).alias("current"),
                               formula_diameter(F.col("age"), "fut_").alias("future"))
        return materialize(joint_minmax(values, ["species", "name_1"]))
    return stage(spark, data_dir, "mapped-species", build)


def formula_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current, future and difference maps per species and province on each province's own grid.

    Writes the rasters by species and province, and the valid points with their values.
    """
    path = out_dir or work_dir(spark, "formula-map")
    points = mapped_species(spark, data_dir)
    write_table(points, f"{path}/points")
    burned = rasterize(points.withColumn("maps", F.struct("current", "future", "diff")), aoi(spark, data_dir), "maps",
                       keys=("species",))
    write_keyed(burned.select("species", "name_1", "ix", "iy", "value.*"), f"{path}/cells", ["species", "name_1"])
    columns = {"species": "string", "name_1": "string", "ix": "long", "iy": "long", "current": "double", "future": "double",
               "diff": "double"}
    written = spark.read.schema(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return written.parquet(f"{path}/cells").select(*columns)


def rank_replanting(points: DataFrame) -> DataFrame:
    """Per species and area: points, those favoured and stressed by future climate, and the species' rank there."""
    counts = points.groupBy("species", "area_id").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(F.col("diff") > 0).alias("favoured"),
        F.count_if(F.col("diff") < 0).alias("stressed"), F.avg("diff").alias("mean_diff"))
    by_favour = Window.partitionBy("area_id").orderBy(F.desc("favoured"))
    return counts.withColumn("rank", F.rank().over(by_favour).cast("long"))


def replanting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where future climate favours replanting a species and where it stresses it, per admin area."""
    areas = load_admin_areas(spark, data_dir)
    centres = map_covariates(spark, data_dir).select("ix", "iy", "cx", "cy")
    placed = geo.containing_polygon(centres, areas.select("area_id", "rings"), "cx", "cy").where("area_id IS NOT NULL")
    points = join_group_table(mapped_species(spark, data_dir), placed.select("ix", "iy", "area_id"), ["ix", "iy"])
    return rank_replanting(points).join(areas.select("area_id", "name_1", "name_2", "name_3"), "area_id").select(
        "species", "area_id", "name_1", "name_2", "name_3", "points", "favoured", "stressed", "mean_diff", "rank")


def map_zones(points: DataFrame, least_change: float = 1e-9) -> DataFrame:
    """Each map point with a change, in the zone of points of its species and effect that it is connected to.

    Points are neighbours if their cells share an edge. ``zone`` is the zone's
    cell with the smallest iy, then the smallest ix.
    """
    change = F.col("future") - F.col("current")
    effect = F.when(change > least_change, "favoured").when(change < -least_change, "stressed")
    rows = materialize(points.select("species", "ix", "iy", "cx", "cy", effect.alias("effect"), change.alias("change")).filter("effect IS NOT NULL"))

    def node(right: int = 0, up: int = 0) -> Column:
        return F.struct("species", "effect", (F.col("iy") + up).alias("iy"), (F.col("ix") + right).alias("ix"))
    nodes = rows.select(node().alias("node"))
    beside = rows.select(node().alias("a"), F.explode(F.array(node(right=1), node(up=1))).alias("b"))
    groups = linked_groups(nodes, beside.join(nodes.withColumnRenamed("node", "b"), "b"))
    return rows.withColumn("node", node()).join(groups, "node").select(*rows.columns, F.struct("label.iy", "label.ix").alias("zone"))


def replanting_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zones of neighbouring map cells where future climate favours or stresses a species, whatever the admin borders.

    Writes the zone of every point.
    """
    path = out_dir or work_dir(spark, "zones")
    write_table(map_zones(mapped_species(spark, data_dir)), f"{path}/points")
    zones = spark.read.parquet(f"{path}/points").groupBy("species", "effect", "zone").agg(
        F.count(F.lit(1)).alias("points"), F.avg("change").alias("mean_change"), F.min("cx").alias("xmin"), F.max("cx").alias("xmax"),
        F.min("cy").alias("ymin"), F.max("cy").alias("ymax"))
    rank = F.rank().over(Window.partitionBy("species", "effect").orderBy(F.desc("points"))).cast("bigint")
    return zones.select("species", "effect", F.col("zone.ix").cast("bigint").alias("ix"), F.col("zone.iy").cast("bigint").alias("iy"), "points",
                        "mean_change", "xmin", "xmax", "ymin", "ymax", rank.alias("rank"))
