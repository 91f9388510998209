"""Passage removal, ranked search and hard negatives against brute force. All rows are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, ranked_search, repeated_passages
from tessera.llm.hard_negatives import mine_hard_negatives, quantized
from tests.oracle import assert_same_rows, duckdb_over

WORDS = "amber Birch cedar delta ember fjord grove heath islet jetty knoll".split()
PASSAGE = " ".join(random.Random(0).choices(WORDS, k=30))


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rows = [(i, f"{sentence(i, 9)} {PASSAGE[:60 + 5 * i]} {sentence(99 - i, 20)}") for i in range(20)]
    rows += [(40, PASSAGE), (41, PASSAGE), (42, PASSAGE.upper()), (43, PASSAGE.replace(" ", "\n\t ")), (44, None), (45, ""),
             (46, " \n"), (47, "one"), (48, sentence(7, 13)), (49, sentence(7, 12)), (50, "Ünïcode É ß 漢字 " * 9),
             (51, "Ünïcode É ß 漢字 " * 8), (52, "x " * 9000), (53, sentence(5, 20_000)), (47, PASSAGE), (47, PASSAGE)]
    return [*rows, (None, PASSAGE), (None, sentence(3, 40)), (None, sentence(3, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, block string, score int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def without_repeats(texts: list, size: int) -> Counter:
    """(doc_id, words, what stays, removed runs) of each text."""
    split = [(math.inf if i is None else i, (t or "").encode().split()) for i, t in texts]
    first: dict = {}
    for i, words in split:
        for k in range(len(words) - size + 1):
            run = tuple(words[k:k + size])
            first[run] = min(i, first.get(run, i))
    out = Counter()
    for i, words in split:
        gone = {j for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] < i for j in range(k, k + size)}
        edges = [k for k in range(len(words) + 1) if (k in gone) != (k - 1 in gone)]
        out[None if i == math.inf else i, len(words), len(gone),
            b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), tuple(zip(edges[::2], edges[1::2]))] += 1
    return out


@pytest.mark.parametrize(("size", "block_bytes"), [(13, 8 << 20), (13, 500), (30, 2000), (4, 2000)])
def test_repeats_match_brute_force(docs, texts, monkeypatch, size, block_bytes):
    monkeypatch.setattr(repeated_passages, "_BLOCK_BYTES", block_bytes)
    rows = repeated_passages.remove_repeats(docs, size).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text, tuple(tuple(s) for s in r.removed)) for r in rows) \
        == without_repeats(texts, size)


def test_lengths_at_most_double():
    for words in range(1, 300):
        lengths = repeated_passages.doubling_lengths(words)
        assert lengths[-1] == words and lengths[0] <= 7 and all(a < b <= 2 * a for a, b in zip(lengths, lengths[1:]))


def test_an_empty_table_keeps_its_form(empty):
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert ranked_search.rank_documents(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_ranking_matches_reference_sql(spark, root):
    assert_same_rows(ranked_search.search_documents(spark, root), duckdb_over(root), ranked_search.RANKED_DOCUMENTS_SQL)


@pytest.mark.parametrize("postings", [1 << 21, 50])
def test_ranking_matches_brute_force(spark, docs, texts, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "_POSTINGS", postings)
    queries = [("a", PASSAGE), ("b", "amber, AMBER; fjord x"), ("c", None), ("d", "漢字 É one"), ("e", "nowhere"), ("a", "x"), (None, "one")]
    items = spark.createDataFrame([(i, t, "y") for i, t in queries], "item_id string, text string, doc_id string")
    held = [(i, Counter(ranked_search.terms(t))) for i, t in texts]
    sizes = [c.total() for _, c in held]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    asked: dict = {}
    for i, t in queries:
        asked.setdefault(i, Counter()).update(ranked_search.terms(t))
    want = Counter()
    for item, query in asked.items():
        scores = []
        for (i, c), size in zip(held, sizes):
            m = 25 + 75 * size * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in query.items() if t in c)
            scores += [(-score, math.inf if i is None else i)] * (score > 0)
        want.update((item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1))
    for block_bytes in (1 << 20, 100):
        rows = ranked_search.rank_documents(docs, items, block_bytes=block_bytes).collect()
        assert Counter(map(tuple, rows)) == want


def test_reading_stops_before_the_lists_end():
    docs = np.arange(5000)
    lists = ranked_search.ImpactLists(np.repeat(docs, 2), np.tile([0, 1], 5000), np.repeat(10_000 - docs, 2))
    looked_up = []

    class Ids(np.ndarray):
        def __getitem__(self, key):
            looked_up.append(key)
            return super().__getitem__(key)

    none = np.zeros(0, np.int64)
    scores, ids = lists.search(Counter({0: 1, 1: 2}), docs.view(Ids), (none, none), 3)
    assert ids.tolist() == [0, 1, 2] and scores.tolist() == [30_000, 29_997, 29_994]
    assert sum(len(k) for k in looked_up) < 100


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    draw = random.Random(3)
    rows = [(i, draw.randrange(3), [draw.randrange(-3, 9) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, 1, rows[5][2]) for i in range(9)] + [(320, 0, []), (321, 1, [4]), (322, 7, [5] * 6), (323, 2, [2 ** 29] * 6)]
    odd = [(330, None, [1] * 6), (331, 1, None), (None, 1, [9] * 6), (5, 2, [99] * 6)]  # the last repeats an id
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, score string")

    def product(a: list, b: list) -> int:
        return sum(x * y for x, y in zip(a, b))

    known = {i: (label, v) for i, label, v in rows}
    known[5] = min(known[5], (2, [99] * 6))
    want = set()
    for a in range(0, 330, 10):
        if a in known:
            ranked = sorted((-product(known[a][1], v), i) for i, (_, v) in known.items() if i != a)
            for p, i in [(-s, i) for s, i in ranked if known[i][0] == known[a][0]][:5]:
                fitting = [(-s, j) for s, j in ranked if known[j][0] != known[a][0] and 50 * p <= -100 * s <= 95 * p]
                want |= {(a, i, rank, j, p, s) for rank, (s, j) in enumerate(fitting[:3], 1)}
    assert {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == want and len(want) > 100
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_quantized_leaves_out_unusable_vectors(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([math.inf, 1.0],), ([None],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(quantized(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
