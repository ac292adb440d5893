"""Reproducible exact sampling, splitting and ordering by a seeded hash.

Rows are ordered within a group by ``md5(seed|key...)``. An exact rank over
that order would normally need a window partitioned by the group, which puts a
hot group into a single task. Instead each group is cut into cells by the first
digits of the hash, as many as its size asks for. A small table of counts tells
how many rows lie before each cell, so ``hash_rank`` ranks rows only inside
their cell, and ``first_by_hash`` ranks only the one cell of a group in which
the wanted rows end; all other rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborcast.config import DEFAULT_SEED
from arborcast.functions.keys import sample_hash
from arborcast.session import join_group_table

CELL_ROWS = 4000  # a group with more rows is cut into cells of this many at most, on average


def _in_cells(df: DataFrame, group: list[str], key: list[str], seed: int) -> DataFrame:
    """The rows with their hash ``_h``, the rows of their group ``_gn`` and of their cell ``_bn``, and ``_off`` rows before the cell."""
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_gn")).withColumn(
        "_digits", F.ceil(F.log2(F.greatest(F.col("_gn") / CELL_ROWS, F.lit(1.0))) / 4).cast("int"))
    hashed = join_group_table(df.withColumn("_h", sample_hash(seed, *key)), sizes, group or F.lit(True)).withColumn(
        "_b", F.substring("_h", F.lit(1), F.col("_digits"))).drop("_digits")
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cells = hashed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_bn")).withColumn(
        "_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    return join_group_table(hashed, cells, [*group, "_b"])


def _rank_in_cell(group: list[str], key: list[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*group, "_b").orderBy("_h", *key))


def hash_rank(df: DataFrame, group: list[str], key: list[str], seed: int = DEFAULT_SEED,
              rank_col: str = "rank", size_col: str | None = "group_n") -> DataFrame:
    """Add the exact 1-based rank of each row in its group by ``md5(seed|key)``.

    Ties on the hash (impossible for distinct keys in practice) fall back to
    the key columns. ``size_col`` receives the group's row count.
    """
    ranked = _in_cells(df, group, key, seed).withColumn(rank_col, F.col("_off") + _rank_in_cell(group, key))
    sizes = {size_col: F.col("_gn")} if size_col else {}
    return ranked.select(*df.columns, *[c.alias(name) for name, c in sizes.items()], rank_col)


def first_by_hash(df: DataFrame, group: list[str], key: list[str], take: Column, seed: int = DEFAULT_SEED, flag: str = "first") -> DataFrame:
    """Mark the first ``take`` rows of each group in the order of ``hash_rank``; ``take`` may use the group's size ``group_n``."""
    cells = _in_cells(df, group, key, seed).withColumnRenamed("_gn", "group_n").withColumn("_left", take - F.col("_off"))
    cut = (F.col("_left") > 0) & (F.col("_left") < F.col("_bn"))
    whole = cells.where(~cut).select(*df.columns, (F.col("_left") > 0).alias(flag))
    return whole.unionByName(cells.where(cut).select(*df.columns, (_rank_in_cell(group, key) <= F.col("_left")).alias(flag)))


def sample_fraction(df: DataFrame, group: str = "species", frac: float = 0.15, seed: int = DEFAULT_SEED,
                    key: str = "record_id") -> DataFrame:
    """Exactly round(frac * n) rows of each group (half to even), without replacement."""
    return first_by_hash(df, [group], [key], F.bround(F.col("group_n") * F.lit(frac), 0), seed).where("first").drop("first")


def sample_cap(df: DataFrame, group: str = "species", cap: int = 3000, seed: int = DEFAULT_SEED,
               key: str = "record_id") -> DataFrame:
    """At most ``cap`` rows per group: the first ``cap`` by seeded hash."""
    return first_by_hash(df, [group], [key], F.lit(cap), seed).where("first").drop("first")


def add_origin_anchors(df: DataFrame, group: str = "species", frac: float = 0.15, seed: int = DEFAULT_SEED,
                       key: str = "record_id") -> DataFrame:
    """Append a ``frac`` copy of each group with age and diameter zero.

    Originals get ``is_anchor`` false and anchors true; ``source_id`` is the
    row the anchor copies.
    """
    originals = df.withColumn("source_id", F.col(key)).withColumn("is_anchor", F.lit(False))
    anchors = (sample_fraction(df, group, frac, seed, key)
               .withColumn("source_id", F.col(key))
               .withColumn("days", F.lit(0.0)).withColumn("dbh_cm", F.lit(0.0))
               .withColumn("is_anchor", F.lit(True)))
    return originals.unionByName(anchors)


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Number all rows 1.. in a reproducible random order keyed by source row and anchor flag."""
    keyed = df.withColumn("_anchor_flag", F.col("is_anchor").cast("int"))
    ranked = hash_rank(keyed, [], ["source_id", "_anchor_flag"], seed, rank_col="position", size_col=None)
    return ranked.drop("_anchor_flag")


def stratified_split(df: DataFrame, group: str = "species", strata: str = "urban_zone", prop: float = 0.75,
                     seed: int = DEFAULT_SEED, key: str = "record_id") -> DataFrame:
    """Label each row 'train' or 'test': the first floor(prop * n) rows of each
    (group, pooled stratum) by seeded hash are training rows."""
    st = _with_strata(df, group, strata)
    marked = first_by_hash(st, [group, "stratum"], [key], F.floor(F.col("group_n") * F.lit(prop)), seed)
    return marked.withColumn("part", F.when(F.col("first"), F.lit("train")).otherwise(F.lit("test"))).drop("first")


def stratified_folds(df: DataFrame, group: str = "species", strata: str = "urban_zone", v: int = 5,
                     seed: int = DEFAULT_SEED, key: str = "record_id") -> DataFrame:
    """Assign fold (rank - 1) mod v + 1 within each (group, pooled stratum)."""
    st = df if "stratum" in df.columns else _with_strata(df, group, strata)
    ranked = hash_rank(st, [group, "stratum"], [key], seed, size_col=None)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % v + 1).cast("long")).drop("rank")


def _with_strata(df: DataFrame, group: str, strata: str, min_share: float = 0.1) -> DataFrame:
    counts = df.groupBy(group, strata).agg(F.count(F.lit(1)).alias("_sn"))
    totals = counts.groupBy(group).agg(F.sum("_sn").alias("_gn"))
    table = counts.join(totals, group)
    table = table.withColumn("stratum", F.when(F.col("_sn") < F.lit(min_share) * F.col("_gn"), F.lit("pooled"))
                             .otherwise(F.coalesce(F.col(strata).cast("string"), F.lit("missing"))))
    table = table.select(F.col(group).alias("_group_key"), F.col(strata).alias("_strata_key"), "stratum")
    cond = (F.col(group) == F.col("_group_key")) & F.col(strata).eqNullSafe(F.col("_strata_key"))
    return join_group_table(df, table, cond).drop("_group_key", "_strata_key")
