"""Quality rules for documents: shape of the text and lines repeated across a host's documents.

Menus, notices and other page furniture come back word for word in many
documents of a host. Lines are normalised and hashed, the distinct documents
that hold each are counted per host, and lines above the limit are taken as
furniture. They are taken out of the texts, and a document that consists mostly
of such lines is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.llm.expressions import GAP, WHITE_SPACE, WORD, let, text_or_empty, words
from arborcast.session import join_group_table, work_dir
from arborcast.sources.tables import read_table

CODE = r"[{}\[\];=<>]"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A line is furniture when more than ``max_documents`` distinct documents of
    its host, and at least ``min_host_share`` of them, hold it. Lines of fewer
    than ``min_line_words`` words and lines with marks of program code belong to
    the running text and never are. Copies of a document count once: two documents are taken
    as copies when the ``copy_windows`` three-word windows with the smallest
    hashes are the same in both, which is likely only where nearly all of their
    text agrees. A line whose documents are mostly copies (fewer than
    ``min_distinct_share`` of them distinct) is no furniture. A document is depleted when less than
    ``min_left_share`` of the words in its distinct lines is left.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_documents: int = 20
    min_host_share: float = 0.1
    min_line_words: int = 3
    copy_windows: int = 12
    min_distinct_share: float = 0.5
    min_left_share: float = 0.3


def window_profile(word_array: Column, copy_windows: int) -> Column:
    """What a text's three-word windows tell, as a struct.

    ``repeated`` is how many words lie in a window that the text has twice or
    more, ``print`` a hash of its ``copy_windows`` smallest window hashes.
    """
    def windows(hashes: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: F.struct(
            F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, k: (w["h"] == F.get(ordered, k - 1)["h"])
                        | (w["h"] == F.get(ordered, k + 1)["h"]))
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    def extend(acc: Column, i: Column) -> Column:
        return F.struct((acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n"), (i + 3).alias("end"))

    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    def profile(ordered: Column) -> Column:
        return F.struct(F.aggregate(let(ordered, starts), nothing, extend, lambda acc: acc["n"]).alias("repeated"),
                        F.xxhash64(F.transform(F.slice(ordered, 1, copy_windows), lambda w: w["h"])).alias("print"))

    return F.when(F.size(word_array) < 4, F.struct(F.lit(0).alias("repeated"), F.xxhash64(word_array).alias("print"))).otherwise(
        let(let(F.transform(word_array, lambda w: F.xxhash64(w)), windows), profile))


def normal_line(line: Column) -> Column:
    """A hash of the line that letter case, digits and the width of gaps don't change."""
    return F.xxhash64(F.lower(F.regexp_replace(F.regexp_replace(F.btrim(line, F.lit(WHITE_SPACE)), GAP, " "), "[0-9]", "0")))


def text_key(text_col: str, host_col: str) -> Column:
    """What decides a document's verdict beside the other documents: its host and a hash of its text."""
    return F.struct(F.col(host_col).cast("string").alias("host"), F.xxhash64(text_or_empty(text_col)).alias("a"),
                    F.xxhash64(F.lit(1), text_or_empty(text_col)).alias("b"))


def text_profile(docs: DataFrame, id_col: str, text_col: str, host_col: str, rules: QualityRules) -> DataFrame:
    """One row per document with its word and line counts and its distinct normalised lines, but without its text.

    ``given`` holds the document's id and ``row`` a number of its own. A null
    text counts as empty. ``lines`` holds, per distinct line that may be
    furniture, its hash within the host and by itself and its words; ``print``
    is the same for copies.
    """
    text, copy_windows = text_or_empty(text_col), rules.copy_windows
    base = docs.select(F.struct(F.col(id_col).alias("id"), text_key(text_col, host_col).alias("key")).alias("given"),
                       F.col(host_col).cast("string").alias("host"), text.alias("t"))
    split = base.select(
        "given", "host", words(F.col("t")).alias("w"),
        F.length(F.translate("t", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("t") - F.length(F.translate("t", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("t", "\n", -1), lambda s: F.btrim(s, F.lit(WHITE_SPACE)) != "").alias("l"))
    hashed = split.select(
        "given", "host", F.size("w").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        window_profile(F.col("w"), copy_windows).alias("windows"),
        F.array_distinct(F.transform("l", lambda s: F.struct(
            F.regexp_count(s, F.lit(WORD)).alias("n"), normal_line(s).alias("h"), s.rlike(CODE).alias("code")))).alias("l"))
    return hashed.select(
        "given", F.monotonically_increasing_id().alias("row"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.col("windows.repeated").cast("long").alias("n_repeat_words"), F.col("windows.print").alias("print"),
        F.aggregate("l", F.lit(0).cast("long"), lambda a, s: a + s["n"]).alias("line_words"),
        F.xxhash64("host", F.col("host").isNull()).alias("host"),
        F.transform(F.filter("l", lambda s: ~s["code"] & (s["n"] >= rules.min_line_words)), lambda s: F.struct(
            F.xxhash64("host", F.col("host").isNull(), s["h"]).alias("line"), s["h"].alias("h"), s["n"].alias("n"))).alias("lines"))


def _judged(docs: DataFrame, id_col: str, text_col: str, host_col: str, rules: QualityRules) -> DataFrame:
    """Each document's id and key as ``given``, its counts and verdict, and the hashes of its furniture lines."""
    path = f"{work_dir(docs.sparkSession, 'quality')}/profile"
    text_profile(docs, id_col, text_col, host_col, rules).write.parquet(path)
    profile = docs.sparkSession.read.parquet(path)
    hosts = profile.groupBy("host", "print").agg(F.lit(1)).groupBy("host").agg(F.count(F.lit(1)).alias("of_host"))
    lines = profile.select("row", "host", "print", F.explode("lines").alias("s")).select("row", "host", "print", "s.*")
    distinct = lines.groupBy("line", "host", "print").agg(F.count(F.lit(1)).alias("rows"))
    common = (distinct.groupBy("line", "host").agg(F.count(F.lit(1)).alias("distinct"), F.sum("rows").alias("rows"))
              .filter((F.col("distinct") > rules.max_documents) & (F.col("distinct") >= rules.min_distinct_share * F.col("rows"))))
    furniture = common.join(hosts, "host").filter(F.col("distinct") >= rules.min_host_share * F.col("of_host")).select("line")
    removed = lines.join(furniture, "line").groupBy("row").agg(F.sum("n").alias("removed"), F.collect_set("h").alias("furniture"))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    left = F.col("line_words") - F.coalesce("removed", F.lit(0))
    return profile.drop("lines", "print", "host").join(removed, "row", "left").select(
        "given", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= rules.min_left_share * F.col("line_words"))).alias("kept"),
        F.coalesce("removed", F.lit(0)).alias("furniture_words"), "furniture")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and the verdict ``kept``.

    ``furniture_words`` counts the words of its furniture lines. Documents
    without a host count as one host's. An empty or null text has no words and
    fails the base rule. Rows that repeat an id are judged each by itself. An
    empty table gives an empty result.
    """
    judged = _judged(docs, id_col, text_col, host_col, rules)
    return judged.select(F.col("given.id").alias(id_col), *judged.columns[1:-1])


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", chars_col: str = "n_chars",
                        rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass every rule, with all their columns and without their furniture lines.

    Where there is a column ``chars_col``, it gets the new length of a text that
    lost lines. Only the keys of documents that go or lose lines are joined to
    the texts.
    """
    changed = _judged(docs, host_col, text_col, host_col, rules).filter(~F.col("kept") | F.col("furniture").isNotNull())
    changed = changed.groupBy("given.key").agg(F.first("kept").alias("kept"), F.first("furniture").alias("furniture"))
    found = join_group_table(docs.select(F.struct(*docs.columns).alias("doc"), text_key(text_col, host_col).alias("k")),
                             changed, F.col("k").eqNullSafe(F.col("key")), "left").filter(F.coalesce("kept", F.lit(True)))
    text, loses = F.col("doc")[text_col], F.col("furniture").isNotNull()
    clean = F.array_join(F.filter(F.split(text, "\n", -1), lambda s: ~F.array_contains("furniture", normal_line(s)) | s.rlike(CODE)), "\n")
    new = {text_col: F.when(loses, clean).otherwise(text)}
    if chars_col in docs.columns:
        new[chars_col] = F.when(loses, F.length(clean).cast(docs.schema[chars_col].dataType)).otherwise(F.col("doc")[chars_col])
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge_documents(read_table(spark, data_dir, "documents"))
