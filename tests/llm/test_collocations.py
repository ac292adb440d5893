"""Collocations against a plain count, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from arborcast.llm.collocations import _set_of_bits, collocations
from arborcast.llm.phrase_counts import count_pairs, count_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, a int"


def plain(docs: list[tuple[str | None, str | None]], min_count: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found, some = [], {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        for p, a in some.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = (b for q, b in some.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * b >= 80 * a for b in inside):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up_documents() -> list[tuple[str | None, str | None]]:
    rng = random.Random(4)
    words = ["Old", "oak", "élan", "É", "row", "of", "the", "x-1", "trees", "a b"]
    docs: list = [(None, "en"), ("", "en"), ("...", None), ("one", "fr"), (" \t\n ", "en")]
    for i in range(150):
        text = "".join(rng.choice(words[:rng.randint(2, 10)]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(60))
        docs.append((text + "New York City hall" * (i % 3), ["en", "de", None][i % 3]))
    return docs


@pytest.mark.parametrize("ranked", [1_000_000, 7])
def test_collocations_equal_a_plain_count(spark, ranked):
    docs = made_up_documents()
    table = spark.createDataFrame([(i, text, lang, "", 0) for i, (text, lang) in enumerate(docs)], SCHEMA).repartition(3)
    got = collocations(table, min_count=8, most=40, ranked=ranked)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, 8, 40)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pairs_in_full_and_sparse_tiles():
    rng = np.random.default_rng(5)
    left, right = rng.integers(0, 900, 300_000), rng.integers(0, 900, 300_000)
    left[:1000] += 5000
    a, b, counts = (part.tolist() for part in count_pairs(left, right))
    assert dict(zip(zip(a, b), counts)) == Counter(zip(left.tolist(), right.tolist()))


def test_phrases_with_a_rare_part_are_not_counted_however_many_are_frequent(spark):
    frequent = {1: [f"w{i}" for i in range(2000)], 2: [f"w{i} w{i + 1}" for i in range(0, 1999) if i % 10]}
    known = [_set_of_bits(spark.createDataFrame([("en", p) for p in phrases], "lang string, phrase string"), size, 1_000_000)
             for size, phrases in frequent.items()]
    texts = pa.array([" ".join(frequent[1]), "w5 w9 w14 w3 rare w7 w8"])
    phrases, counts = count_phrases(texts, "en", known)
    whole = {f"w{i} w{i + 1} w{i + 2}" for i in range(1998) if i % 10 and (i + 1) % 10}
    # A few rare phrases may pass by chance.
    assert whole <= set(phrases.to_pylist()) and len(phrases) < len(whole) + 40 and set(counts.tolist()) == {1}
