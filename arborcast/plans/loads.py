"""Jobs that ingest inventory loads: the stream ingest, stream lateness counts and the daily merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arborcast.session import work_dir
from arborcast.sources.tables import read_table, write_table
from arborcast.streaming import inventory


def load_files(data_dir: str) -> str:
    """The inventory's load files, whether the table is one file or a folder of part files.

    The stream reader takes a single file only through a glob; this one matches just that name.
    """
    return f"{data_dir.rstrip('/')}/tree_inventory.parque[t]"


def ingest_inventory_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the inventory, drop re-sent records, validate and split into clean rows and a quarantine."""
    out = out_dir or work_dir(spark, "ingest")
    schema = read_table(spark, data_dir, "tree_inventory").schema
    inventory.run_ingest(spark, load_files(data_dir), f"{out}/table", f"{out}/checkpoint", schema)
    return inventory.read_ingested(spark, f"{out}/table")


def load_lateness_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the inventory and count rows, records and late rows per survey month."""
    out = out_dir or work_dir(spark, "lateness")
    schema = read_table(spark, data_dir, "tree_inventory").schema
    inventory.run_lateness(spark, load_files(data_dir), f"{out}/table", f"{out}/checkpoint", schema)
    return inventory.read_lateness(spark, f"{out}/table")


def merge_inventory_loads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the daily loads into a current table keyed by record id; report counts per load day.

    With the same ``out_dir``, a later run merges only the days that came since.
    """
    out = out_dir or work_dir(spark, "loads")
    inventory.merge_loads(spark, read_table(spark, data_dir, "tree_inventory"), out)
    write_table(inventory.load_counts(spark, out), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


# Reference SQL (DuckDB) over the raw inventory, used by the tests.
MERGE_LOADS_SQL = """
WITH d AS (SELECT record_id, CAST(loaded_at AS DATE) AS load_date FROM tree_inventory),
firsts AS (SELECT record_id, min(load_date) AS first_date FROM d GROUP BY record_id),
per_day AS (SELECT load_date, count(*) AS rows FROM d GROUP BY load_date),
news AS (SELECT first_date AS load_date, count(*) AS new_records FROM firsts GROUP BY first_date)
SELECT p.load_date, p.rows, coalesce(n.new_records, 0) AS new_records,
       p.rows - coalesce(n.new_records, 0) AS repeated_rows,
       sum(coalesce(n.new_records, 0)) OVER (ORDER BY p.load_date) AS current_records
FROM per_day p LEFT JOIN news n USING (load_date)
"""

LOAD_LATENESS_SQL = """
WITH r AS (SELECT record_id, CAST(date_trunc('month', surveyed_on) AS DATE) AS survey_month, loaded_at
           FROM tree_inventory),
f AS (SELECT survey_month, min(loaded_at) AS first_loaded FROM r GROUP BY survey_month)
SELECT r.survey_month, count(*) AS rows, count(DISTINCT r.record_id) AS records,
       count(*) FILTER (WHERE r.loaded_at > f.first_loaded + INTERVAL 180 DAY) AS late_rows
FROM r JOIN f USING (survey_month) GROUP BY r.survey_month
"""

INGEST_STREAM_SQL = """
WITH t AS (
  SELECT record_id, any_value(species) AS species, any_value(dbh_cm) AS dbh_cm, any_value(days) AS days,
         any_value(x) AS x, any_value(y) AS y, any_value(surveyed_on) AS surveyed_on,
         any_value(loaded_at) AS loaded_at
  FROM tree_inventory GROUP BY record_id),
c AS (
  SELECT *, CASE
    WHEN species IS NULL OR NOT regexp_matches(species, '\\S') THEN 'species'
    WHEN dbh_cm IS NULL OR isnan(dbh_cm) OR NOT (dbh_cm > 0 AND dbh_cm < 500) THEN 'dbh'
    WHEN days IS NULL OR isnan(days) OR NOT (days >= 0 AND days <= 36500) THEN 'days'
    WHEN x IS NULL OR isnan(x) OR y IS NULL OR isnan(y) THEN 'coords' END AS reason
  FROM t)
SELECT record_id, species, dbh_cm, days, x, y, surveyed_on, loaded_at, reason IS NULL AS valid, reason FROM c
"""
