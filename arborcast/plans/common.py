"""Shared stage outputs of the named jobs, computed once per session and data folder.

Stages such as the training table are written out; later jobs in the same
session read them instead of recomputing the cleaning passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark knows."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def data_stamp(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and times of the tables in a folder, which change when a table is written anew."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(place):
        return ""
    tables = store.listStatus(place)
    return ";".join(sorted(f"{t.getPath().getName()},{t.getLen()},{t.getModificationTime()}" for t in tables))


_CACHE: dict[tuple, DataFrame] = {}


def stage(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the stage ``name`` for the tables in ``data_dir`` as they are now, building it on first use."""
    key = (spark.sparkContext.applicationId, spark.sparkContext.getCheckpointDir(), data_dir.rstrip("/"),
           data_stamp(spark, data_dir), name)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def clear() -> None:
    """Forget every stage (the files stay beneath the checkpoint folder)."""
    _CACHE.clear()
