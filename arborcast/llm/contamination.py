"""Find passages of benchmark items in training documents.

Every short word sequence of an item seeds the search. Where a document holds
a seed and the words around it have enough in common with the item, the two
are aligned by the Smith-Waterman method, so copies with changed, added or
left-out words are found as well as exact ones. Letter case makes no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborcast.llm.expressions import text_or_empty
from arborcast.llm.ordering import running_totals
from arborcast.llm.shingles import hash_sequences, hash_words, scramble
from arborcast.session import work_dir
from arborcast.sources.tables import read_table


@dataclass(frozen=True)
class AlignmentRules:
    """Scores of the alignment and what counts as a passage.

    The best alignment's score is divided by the score of the whole item. A
    passage shares three words in a row with its item, or two and two with
    another word between. Items with fewer than ``min_words`` words are found
    only as whole copies, and those with fewer than three words aren't searched.
    """

    match: int = 2
    mismatch: int = -1
    gap: int = -1
    min_score: float = 0.4
    min_words: int = 8


# Items are searched in blocks of at most about this many characters, one pass
# over the documents for each, so what a task holds doesn't grow with their number.
ITEM_BLOCK = 8_000_000


def seeds_from(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """For each kind of seed its length in words and a hash of the seed that begins at each word.

    The second kind leaves out its third word, so that copies with every third word changed hold it.
    """
    pairs = hash_sequences(words, 2)
    return [(3, hash_sequences(words, 3)), (5, scramble(pairs[:-3] * np.uint64(3) + pairs[3:]) if len(pairs) > 3 else pairs[:0])]


class ItemBlock:
    """The items of one block: their words as hashes and their seeds."""

    def __init__(self, rows: list[tuple[int, str]], rules: AlignmentRules):
        words, starts = hash_words(pa.array([text for _, text in rows], pa.string()))
        self.rules, self.ids, self.words = rules, [], []
        seeds, items, places = [], [], []
        for (item, _), a, b in zip(rows, starts[:-1], starts[1:]):
            if b - a >= 3:
                for _, own in seeds_from(words[a:b]):
                    seeds.append(own)
                    items.append(np.full(len(own), len(self.ids)))
                    places.append(np.arange(len(own)))
                self.ids.append(item)
                self.words.append(words[a:b])
        none = np.empty(0, np.int64)
        every = np.concatenate(seeds or [none.astype(np.uint64)])
        order = np.argsort(every, kind="stable")
        self.items, self.places = np.concatenate(items or [none])[order], np.concatenate(places or [none])[order]
        self.distinct, self.first = np.unique(every[order], return_index=True)
        self.last = np.append(self.first[1:], len(every))

    def hits(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``sequences`` that hold a seed, and which of the distinct seeds it is."""
        if not len(self.distinct):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        near = np.minimum(np.searchsorted(self.distinct, sequences), len(self.distinct) - 1)
        at = np.flatnonzero(self.distinct[near] == sequences)
        return at, near[at]

    def passages(self, words: np.ndarray, at: np.ndarray, seed: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, first word, end word) of the best passage of every item that a document holds."""
        count = self.last[seed] - self.first[seed]
        entry = np.repeat(self.first[seed] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        item, begin = self.items[entry], np.repeat(at, count) - self.places[entry]
        order = np.lexsort((begin, item))
        best: dict[int, tuple[float, int, int]] = {}
        searched = (-1, 0)  # the item and the end of the last stretch that was aligned
        for k in order:
            i, start = int(item[k]), int(begin[k])
            own = self.words[i]
            # No passage that scores enough has more words added than this.
            slack = int(self.rules.match * len(own) * (1 - self.rules.min_score) / -self.rules.gap) + 1 if self.rules.gap else len(words)
            least = self.rules.min_score if len(own) >= self.rules.min_words else 1
            if i == searched[0] and start + len(own) + slack <= searched[1]:
                continue
            low, high = max(start - slack, 0), start + 2 * len(own) + slack
            searched = (i, high)
            part = words[low:high]
            if np.isin(own, part).mean() >= least:
                score, a, b = align(own, part, self.rules)
                if score >= least and score > best.get(i, (0.0,))[0]:
                    best[i] = (score, low + a, low + b)
        for i, (score, a, b) in best.items():
            yield self.ids[i], score, a, b


def align(item: np.ndarray, part: np.ndarray, rules: AlignmentRules) -> tuple[float, int, int]:
    """The best local alignment's share of the item's full score, and where it lies in ``part``."""
    gaps = np.arange(len(part) + 1) * rules.gap
    row, origin = np.zeros(len(part) + 1), np.arange(len(part) + 1)
    top, where = 0.0, (0, 0)
    for word in item:
        straight = row[:-1] + np.where(part == word, rules.match, rules.mismatch)
        down = row[1:] + rules.gap
        new = np.concatenate(([0.0], np.maximum(straight, down)))
        start = np.concatenate(([0], np.where(straight >= down, origin[:-1], origin[1:])))
        fresh = new <= 0
        new[fresh], start[fresh] = 0.0, np.flatnonzero(fresh)
        # Gaps to the right: the best earlier cell less its distance.
        level = new - gaps
        best = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == best, np.arange(len(level)), 0))
        row, origin = best + gaps, start[source]
        end = int(row.argmax())
        if row[end] > top:
            top, where = float(row[end]), (int(origin[end]), end)
    return top / (rules.match * len(item)), *where


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", rules: AlignmentRules = AlignmentRules()) -> DataFrame:
    """One row per document and item found in it: the score, and the passage's first and end word.

    Ids should be whole numbers. Null and empty texts hold nothing. Items that
    repeat a text are each reported, rows that repeat an item's id and text
    once per document. Empty tables give an empty result.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(text_or_empty(text_col)).alias("text"))
    listed = items.select(F.col(item_col).cast("long").alias("item"), F.lower(text_or_empty(item_text_col)).alias("text")).distinct()
    sized = running_totals(listed, [F.col("item"), F.col("text")], {"before": F.length("text")}).withColumn(
        "block", F.floor(F.col("before") / ITEM_BLOCK))
    schema = "id long, item long, score double, first_word long, end_word long"
    for (number,) in sized.select("block").distinct().collect():
        rows = sized.filter(F.col("block") == number).select("item", "text").collect()
        _search(texts, ItemBlock([tuple(r) for r in rows], rules), schema).write.parquet(f"{path}/block={number}")
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=-1")
    return spark.read.schema(schema).parquet(path).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "score", "first_word", "end_word").distinct()


def _search(texts: DataFrame, block: ItemBlock, schema: str) -> DataFrame:
    """The passages of one block of items in all texts."""
    context = texts.sparkSession.sparkContext
    every = context.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            words, starts = hash_words(batch.column(1))
            hits = []
            for width, sequences in seeds_from(words):
                at, seed = every.value.hits(sequences)
                inside = np.searchsorted(starts, at, "right") - 1
                whole = at + width <= starts[inside + 1]
                hits.append((at[whole], seed[whole], inside[whole]))
            at, seed, inside = (np.concatenate(part) for part in zip(*hits))
            order = np.argsort(inside, kind="stable")
            at, seed, inside = at[order], seed[order], inside[order]
            cuts = np.flatnonzero(np.diff(inside, prepend=-1))
            found = []
            for a, b in zip(cuts, np.append(cuts[1:], len(inside))):
                text = int(inside[a])
                own = words[starts[text]:starts[text + 1]]
                key = batch.column(0)[text].as_py()
                found += [(key, *p) for p in every.value.passages(own, at[a:b] - starts[text], seed[a:b])]
            columns = list(zip(*found)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "item", "score", "first_word", "end_word"])

    return texts.mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """The documents that hold no passage of an item, with all their columns.

    A document goes by its text alone, so null and repeated ids make no
    difference, and all copies of a contaminated text go.
    """
    key = F.xxhash64(text_or_empty(text_col))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    found = find_passages(texts, items, "key", "text", item_col, item_text_col).select(F.col("key").alias("_found")).distinct()
    return docs.join(found, key == found["_found"], "left_anti")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages in the documents of the corpus."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
