"""Session helpers: lineage cuts and joins with group-level tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "arborcast") -> SparkSession:
    """A local session for tests and benchmarks, with adaptive execution on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a local
    session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running arborcast jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arborcast-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs beneath the shared checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/arborcast-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it as Parquet beneath the checkpoint folder.

    Later steps read only the columns that they need, and Spark knows the table's size.
    """
    path = work_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_blocks(df: DataFrame) -> DataFrame:
    """As ``materialize``, for rows of many megabytes, of which Parquet would hold hundreds in memory at once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_group_table(df: DataFrame, table: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a group-level table (one row per species, year, bin, ...) onto row-level data.

    The table is written once, so the rows it was made from aren't computed
    again, and Spark knows its size in bytes: it broadcasts a small one and
    shuffles both sides for a large one, splitting skewed keys.
    """
    spark, path = table.sparkSession, work_dir(table.sparkSession, "groups")
    table.write.parquet(path)
    return df.join(spark.read.schema(table.schema).parquet(path), on, how)
