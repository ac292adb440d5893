"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

# Matches are folded into positions in blocks of this many, so that a text
# with very many matches costs far less than the square of their number.
_FOLD_BLOCK = 512

_SPAN = "struct<start:long,end:long,value:string,before:string,after:string>"


def text_or_empty(col: str | Column) -> Column:
    """The text, with null read as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def words(text: Column) -> Column:
    """The text's words in order; an empty array for a text without words."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP, -1))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once even where ``use`` reads it in a loop."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str, context: int = 0, shortest: int = 1) -> Column:
    """Every leftmost non-overlapping match of ``pattern`` as an array of spans.

    A span has its start and end in code points (end exclusive), its value and
    up to ``context`` characters of the text on either side, other matches
    included; a match has at least ``shortest`` characters. The pieces between the matches are what ``split`` leaves, so the lengths of
    pieces and matches add up to the positions.
    """
    return let(F.split(text, pattern, -1), lambda gaps: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: _placed(gaps, hits, context, -(-context // shortest))))


def _placed(gaps: Column, hits: Column, context: int, reach: int) -> Column:
    """The matches with their positions, folded from the lengths of gaps and matches.

    The context of a match lies in the gaps beside it and up to ``reach`` matches on.
    """
    def joined(pieces: list[Column]) -> Column:
        return F.concat(*[F.coalesce(p, F.lit("")) for p in pieces])

    def before(i: Column) -> Column:
        pieces = [p for k in range(reach, 0, -1) for p in (F.right(F.get(gaps, i - k), F.lit(context)), F.get(hits, i - k))]
        return F.right(joined([*pieces, F.right(F.get(gaps, i), F.lit(context))]), F.lit(context))

    def after(i: Column) -> Column:
        pieces = [p for k in range(1, reach + 1) for p in (F.get(hits, i + k), F.left(F.get(gaps, i + k + 1), F.lit(context)))]
        return F.left(joined([F.left(F.get(gaps, i + 1), F.lit(context)), *pieces]), F.lit(context))

    def part(hit: Column, i: Column) -> Column:
        return F.struct(
            F.length(F.get(gaps, i)).cast("long").alias("gap"), F.length(hit).cast("long").alias("size"),
            hit.alias("value"), (before(i) if context else F.lit("")).alias("before"),
            (after(i) if context else F.lit("")).alias("after"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        span = F.struct(start.alias("start"), (start + part["size"]).alias("end"), part["value"].alias("value"),
                        part["before"].alias("before"), part["after"].alias("after"))
        return F.struct((start + part["size"]).alias("at"),
                        F.concat(acc["spans"], F.array(span).cast(f"array<{_SPAN}>")).alias("spans"))

    def block(acc: Column, first: Column) -> Column:
        empty = F.struct(acc["at"].alias("at"), no_spans().alias("spans"))
        return let(F.aggregate(F.slice(acc["parts"], first, F.lit(_FOLD_BLOCK)), empty, step), lambda folded: F.struct(
            acc["parts"].alias("parts"), folded["at"].alias("at"),
            F.concat(acc["blocks"], F.array(folded["spans"])).alias("blocks")))

    start = F.struct(F.transform(hits, part).alias("parts"), F.lit(0).cast("long").alias("at"),
                     F.array().cast(f"array<array<{_SPAN}>>").alias("blocks"))
    firsts = F.sequence(F.lit(1), F.greatest(F.size(hits), F.lit(1)), F.lit(_FOLD_BLOCK))
    return F.flatten(F.aggregate(firsts, start, block, lambda acc: acc["blocks"]))


def no_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(f"array<{_SPAN}>")


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """Spans as (start, rank, end, kind), which sorts by position and then by kind."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with any of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def span_list(spans: Column) -> Column:
    """Labelled spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
