"""Table sources and sinks.

Tables live as one Parquet dataset per name under a data folder. Between
stages the pipeline writes Parquet; CSV is supported at the edges for users
whose exports are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header; empty fields and ``NA`` are null."""
    reader = spark.read.option("header", True).option("nullValue", "NA")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_keyed(spark: SparkSession, glob: str, key_regex: str, key_col: str = "key") -> DataFrame:
    """Stack many per-group CSV files, taking each row's group from its file name."""
    df = read_csv_table(spark, glob)
    # File names come percent-encoded, but with a plain plus sign, which decoding would turn into a space.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.withColumn(key_col, F.regexp_extract(name, key_regex, 1))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in every floating-point column by null."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def load_trees(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Inventory trees: one row per record_id, NaN read as null; all columns or those named.

    A re-sent record repeats as an exact copy, so keeping any copy per id is
    exact. Texts are grouped by along with the id: Spark can't update them in
    a hash table, and would sort all rows twice to keep the first of each id.
    """
    raw = read_table(spark, data_dir, "tree_inventory")
    raw = raw.select(columns or raw.columns)
    keys = ["record_id", *[name for name, kind in raw.dtypes if kind == "string" and name != "record_id"]]
    return nan_to_null(raw.dropDuplicates(keys))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated diameter readings, NaN read as null."""
    return nan_to_null(read_table(spark, data_dir, "dbh_readings"))


def load_admin_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administrative areas with even-odd rings in lon/lat."""
    return read_table(spark, data_dir, "admin_areas")


def load_raster_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raster layer and tile: origin, resolution, size, nodata."""
    return read_table(spark, data_dir, "raster_grids")


def load_raster_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raster cell values keyed by (grid_id, band, ix, iy); absent cells are no data.

    Cells equal in their key are copies, so one row per key is kept.
    """
    cells = read_table(spark, data_dir, "raster_cells")
    return nan_to_null(cells.dropDuplicates(["grid_id", "band", "ix", "iy"]))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a table as Parquet, or CSV with a header and ``NA`` for null."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NA").csv(path)
    else:
        writer.parquet(path)
    return path


WRITE_SPREAD = 16  # tasks that share the rows of one key value when writing partitioned output


def partition_value(col: str):
    """A short, filesystem-safe folder value for a key: a readable prefix and a hash of the whole value.

    Keys such as species names may be hundreds of characters long or hold
    characters a file system rejects; the full value stays in the data.
    """
    c = F.col(col).cast("string")
    return F.concat(F.substring(F.regexp_replace(c, "[^A-Za-z0-9]+", "_"), 1, 48), F.lit("-"),
                    F.hex(F.xxhash64(c)))


def write_keyed(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite") -> str:
    """Write one Parquet partition folder per key value (for example per species).

    Folders are named by ``partition_value`` in ``<key>_part`` columns; the key
    columns stay in the files. Rows of one key are spread over a few writer
    tasks by a row hash, so a key holding a large share of rows is not written
    by a single task.
    """
    parts = [f"{k}_part" for k in keys]
    out = df
    for k, p in zip(keys, parts):
        out = out.withColumn(p, partition_value(k))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(WRITE_SPREAD))
    out.repartition(*[F.col(p) for p in parts], spread).write.mode(mode).partitionBy(*parts).parquet(path)
    return path


def write_features(df: DataFrame, path: str, x: str = "x", y: str = "y", mode: str = "overwrite") -> str:
    """Write points with their attributes plus a WKT geometry column."""
    wkt = F.when(F.col(x).isNotNull() & F.col(y).isNotNull(),
                 F.format_string("POINT (%.8f %.8f)", F.col(x), F.col(y)))
    df.withColumn("geometry_wkt", wkt).write.mode(mode).parquet(path)
    return path


def write_raster(cells: DataFrame, grids: DataFrame, path: str, keys: list[str], mode: str = "overwrite") -> str:
    """Write raster cells partitioned by ``keys`` (as in ``write_keyed``) and the grid table beside them."""
    write_keyed(cells, f"{path}/cells", keys, mode)
    grids.write.mode(mode).parquet(f"{path}/grids")
    return path
