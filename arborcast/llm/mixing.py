"""Mix the sources of a corpus to target weights.

A source's target divided by its size is its repetition rate: every document
is emitted as often as the whole part of the rate says, and once more with a
probability equal to the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.llm.expressions import WORD, text_or_empty
from arborcast.llm.ordering import running_totals
from arborcast.session import work_dir
from arborcast.sources.tables import read_table

# No source is repeated more often than this.
MAX_REPEATS = 3.0


def share_targets(sources: DataFrame, size: str, weight: str, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the total of ``size`` shared by weight, up to ``max_repeats`` times each source's size.

    What a source can't take goes to the others by their weights. Every pass
    settles the sources that are above their limit at the present level, and
    the level only rises, so the passes end once none is added. The driver
    reads one row of sums per pass.
    """
    limit, level = F.col(size) * max_repeats, 0.0
    total = sources.agg(F.sum(size)).first()[0] or 0
    settled = -1
    while True:
        full = limit <= F.col(weight) * level
        row = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.sum(F.when(~full, F.col(weight))),
                          F.count(F.when(full, 1))).first()
        if row[1] is None or row[2] == settled:
            break
        settled, level = row[2], max(level, (total - row[0]) / row[1])
    return sources.withColumn("target", F.least(limit, F.col(weight) * F.lit(level)).cast("double"))


def copies(rate: Column, place: Column, source: Column) -> Column:
    """How often to emit a document: the whole part of the rate, plus a draw on its fraction.

    The draw is uniform, seeded by the source's hash, and moves on by the
    fraction from one place to the next. A document's chance is exactly the
    fraction, while neighbouring places, which hold documents of like size,
    don't all win or all lose; so the words taken come near the target.
    """
    fraction = rate - F.floor(rate)
    seed = F.shiftrightunsigned(F.xxhash64(source, source.isNull()), 11).cast("double") / float(1 << 53)
    position = seed + F.pmod(place.cast("double") * fraction, F.lit(1.0))
    draw = position - F.floor(position)
    return (F.floor(rate) + F.when(draw + fraction >= 1.0, 1).otherwise(0)).cast("long")


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document its words, its source's size and target, and ``copies``, how often the mix holds it.

    Sources in order of their code points weigh 1, 2 and 3 in turn; a null
    source counts as one, the last. A null or empty text has no words. Rows
    that repeat an id are documents of their own. An empty table gives an
    empty plan.
    """
    path = work_dir(docs.sparkSession, "mixing")
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                 F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"))
     .write.parquet(f"{path}/sizes"))
    sizes = docs.sparkSession.read.parquet(f"{path}/sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(sources, [F.col("source").asc_nulls_last()], {"rank": F.lit(1)})
    weighted = ranked.withColumn("weight", (F.col("rank") % 3 + 1).cast("double"))
    targets = share_targets(weighted, "source_size", "weight").select(
        F.col("source").alias("_source"), "source_size", "target")
    by_size = [F.col("source").asc_nulls_last(), F.desc("size"), F.xxhash64("id"), F.col("id")]
    placed = running_totals(sizes, by_size, {"place": F.lit(1)})
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("id", "source", "size", "source_size", "target",
                    copies(rate, F.col("place"), F.col("source")).alias("copies")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as its plan says, with all its columns.

    Documents that share an id, as in a corpus that was mixed before, each
    get the copies of one of them.
    """
    plan = (plan_mix(docs, id_col, text_col, source_col).groupBy("id").agg(F.max("copies").alias("_copies"))
            .withColumnRenamed("id", "_id").filter("_copies > 0"))
    return (docs.join(plan, docs[id_col].eqNullSafe(plan["_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns]))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document of the corpus."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
