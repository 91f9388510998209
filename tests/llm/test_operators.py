"""Operators on texts and vectors against brute force, exact round trips and held-out labels.

All rows are made up for the tests.
"""

from __future__ import annotations

import gzip
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (decontamination, jaccard_join, lattice_lm, packing, quality, sharding, token_counts,
                         toxicity, vector_join, warc)
from tessera.llm.components import connected_components
from tessera.llm.unigram import Lattice, load_pieces

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll larch marsh north ocean".split()
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = sentence(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (3, 60, 119)]
    rows = [" ".join(base), " ".join(base), *near, None, "", " \n\t", "one", "One", "a b c d", "a b c d e", "Ünïcode É ß 漢字",
            sentence(2, 9000), *(sentence(k, 40) for k in range(10, 40))]
    return [*enumerate(rows), (None, "a b c d"), (5, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_components_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(40, 41), (41, 40), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 41: 40}


def jobs_of(spark, action) -> int:
    """The jobs that ``action`` starts when its shuffles have 32 partitions each."""
    held = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, group = {k: spark.conf.get(k) for k in held}, f"jobs-{random.random()}"
    for k, v in held.items():
        spark.conf.set(k, v)
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)


def test_components_of_stars_need_no_further_round(spark):
    stars = spark.createDataFrame([(i, i % 3) for i in range(3, 30)], "a long, b long")
    joined = stars.union(spark.createDataFrame([(29, 0)], "a long, b long"))
    found = {}
    assert jobs_of(spark, lambda: found.update(connected_components(stars, "a", "b").collect())) < 10
    assert found == {i: i % 3 for i in range(30)}
    assert dict(connected_components(joined, "a", "b").collect()) == {i: 1 if i % 3 == 1 else 0 for i in range(30)}


def test_sets_are_chosen_by_few_jobs(spark, docs):
    wanted = docs.select("doc_id").where("doc_id < 12")
    assert 0 < jobs_of(spark, lambda: jaccard_join._sets_of(docs, wanted, 8)) < 10


def shingles(text: str | None) -> set:
    words = [w for w in (text or "").encode().lower().split()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_text_links_match_brute_force(docs, texts, empty):
    sets = [(i, shingles(t)) for i, t in texts if i is not None]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = jaccard_join.link_texts(docs).collect()
    assert len(rows) == len(texts)
    assert Counter((r.doc_id, r.n_shingles) for r in rows) == Counter((i, len(shingles(t))) for i, t in texts)
    assert all(r.component_id == root.get(r.doc_id) for r in rows)
    assert root[4] == 0 and jaccard_join.link_texts(empty).count() == 0


def test_a_copy_without_id_hides_no_links(spark):
    base = sentence(1, 120)
    rows = [(None, base), (7, base), (3, base + " changed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in jaccard_join.link_texts(docs).collect()} == {None: None, 7: 3, 3: 3}


def test_texts_that_share_an_id_keep_their_links(spark):
    rows = [(i // 2 if i < 20 else i, sentence(i % 20, 60) + " changed" * (i // 20)) for i in range(40)]
    found = jaccard_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, i % 20 // 2 if i > 19 else i) for i, _ in rows)


def test_similar_sets_share_a_region():
    rng = np.random.default_rng(5)
    for n in (1, 2, 4, 5, 7, 9, 31, 32, 33, 100, 127, 500, 1023):
        for _ in range(60):
            a = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
            lost = rng.integers(0, n // 5 + 1)
            added = rng.integers(0, n // 4 + 1)
            b = np.unique(np.concatenate([rng.permutation(a)[lost:], rng.integers(0, 1 << 64, added, dtype=np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 9 * both >= 4 * (len(a) + len(b)):
                assert len(np.intersect1d(jaccard_join.region_keys(a), jaccard_join.region_keys(b)))


def test_bitmaps_of_similar_sets_are_close():
    rng = np.random.default_rng(6)
    for n in (1, 5, 15, 16, 17, 31, 33, 100, 127, 129, 500, 1023):
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
            b = np.unique(np.concatenate([rng.permutation(a)[n // 10:], rng.integers(0, 1 << 64, n // 9, dtype=np.uint64)]))
            odd, size = [jaccard_join.odd_bits(s).tobytes() for s in (a, b)], np.array([len(a), len(b)])
            close = jaccard_join._close(size, odd, np.array([0]), np.array([1]))[0]
            assert close or 9 * len(np.intersect1d(a, b)) < 4 * size.sum()


@pytest.mark.parametrize("whole", [True, False])
def test_a_group_of_near_copies_makes_few_pairs(spark, monkeypatch, whole):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 64, 200, dtype=np.uint64)
    sets = [np.unique(np.append(rng.permutation(base)[changed:], rng.integers(0, 1 << 64, changed, dtype=np.uint64)))
            for changed in rng.integers(3, 18, 80)]
    links = [(i, j) for i, j in itertools.combinations(range(80), 2)
             if 9 * len(np.intersect1d(sets[i], sets[j])) >= 4 * (len(sets[i]) + len(sets[j]))]
    assert len(links) > 500
    rows = [(i, np.bincount(s.astype(np.uint64) & np.uint64(63), minlength=64).astype(np.uint8).tobytes(),
             jaccard_join.odd_bits(s).tobytes(), s.tobytes()) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "set_id long, point binary, odd binary, shingles binary")
    shared, parts = table.select("set_id", F.lit(1).alias("region")), spark.createDataFrame([(1, 0)], "node long, component long")
    pairs = jaccard_join._search(shared, table if whole else table.drop("shingles"), parts).collect()
    assert len(pairs) < len(sets)
    reached = jaccard_join._reached(80, *np.array(links + [(0, 1)]).T)
    found = jaccard_join._reached(80, *np.array([(r.a, r.b) for r in pairs] + [(0, 1)]).T)
    if whole:
        assert {tuple(sorted((r.a, r.b))) for r in pairs} <= set(links) and found.tolist() == reached.tolist()
    else:
        assert all(found[i] == found[j] for i, j in links)
    monkeypatch.setattr(jaccard_join, "_REGION", 30)  # now the sets are searched in several blocks
    pairs = jaccard_join._search(shared, table if whole else table.drop("shingles"), parts).collect()
    found = jaccard_join._reached(80, *np.array([(r.a, r.b) for r in pairs] + [(0, 1)]).T)
    assert all(found[i] == found[j] for i, j in links)


def test_tree_search_is_exact():
    points = np.random.default_rng(1).poisson(2, (700, 64))
    points[::7] = points[0]
    size = points.sum(1)
    x, y = jaccard_join.CountTree(points).search(points[:50])
    want = {(i, j) for i in range(50) for j in range(700)
            if 9 * np.minimum(points[i], points[j]).sum() >= 4 * (size[i] + size[j])}
    assert set(zip(x.tolist(), y.tolist())) == want


def test_packing_keeps_every_token_once(docs, texts, empty):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = packing.pack_texts(docs).collect()
    pieces = Counter()
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        pieces.update((i, s, len(p := ids[s:s + 2048]), zlib.crc32(p.tobytes()), len(ids)) for s in range(0, len(ids), 2048))
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == pieces
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert packing.pack_texts(empty).count() == 0


def test_short_pieces_waste_little(spark):
    rows = spark.range(1_000_000).selectExpr("id", "1L AS length").union(spark.range(3000).selectExpr("id", "1 + id % 130 AS length"))
    packed = packing.pack(rows, "length").groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.expr("offset + length")).alias("end"))
    sequences, tokens, longest, gaps = packed.agg(F.count("*"), F.sum("n"), F.max("end"), F.count_if(F.expr("n != end"))).first()
    total = 1_000_000 + sum(1 + i % 130 for i in range(3000))
    assert (tokens, gaps) == (total, 0) and longest <= 2048 and sequences <= total / 2048 * 1.02


def test_sequence_plan_uses_each_piece_once_with_little_padding():
    counts = np.random.default_rng(2).integers(3000, 5000, 64) // np.arange(1, 65)  # mostly short pieces
    plan = packing.plan_sequences(counts)
    used = np.zeros(64, int)
    for bins, repeats in plan:
        np.add.at(used, bins, repeats)
        assert sum(b + 1 for b in bins) <= 64
    assert (used == counts).all()
    assert sum(r for _, r in plan) <= 1.02 * (counts * np.arange(1, 65)).sum() / 64 + 1


def test_fast_tokenizer_path_equals_the_tokenizer():
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    fast, slow, rng = packing.WordTokenizer(definition), Tokenizer.from_str(definition), random.Random(3)
    signs = [*"abzABZ019.,!?'#<|>- \t\n\x00\x1c\x7f\u0085 ́éÉßẞÿŸİſ漢😀½", "'s", "'ll", "<|endoftext|>"]
    for _ in range(4000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 14)))
        assert np.frombuffer(fast(text), "<u4").tolist() == slow.encode(text, add_special_tokens=False).ids


def test_shards_number_their_rows_and_grow_only_into_the_new_one(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.lit("old").alias("slot"))
    tree = sharding.even_tree()
    found = sharding.shard_rows(rows, "k", tree, sharding.with_new_region(tree, 24)).collect()
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.k == 7}) == 1
    assert sharding.shard_rows(rows.limit(0), "k", tree).count() == 0


def test_weights_move_rows_only_where_they_change(spark):
    tree = {"a": {"r": {0: 1.0, 1: 1.0}}, "b": {"r": {2: 1.0, 3: 1.0}}}
    more = {"a": {"r": {0: 1.0, 1: 1.0}}, "b": {"r": {2: 1.0, 3: 3.0}}}
    rows = spark.range(20000).select(sharding.place(F.col("id"), tree).alias("x"), sharding.place(F.col("id"), more).alias("y")).collect()
    assert all(r.x == r.y or r.y in (2, 3) for r in rows)
    assert abs(sum(r.y == 3 for r in rows) / 20000 - 0.5) < 0.02


def test_benchmark_passages_are_found_in_place(spark):
    items = spark.createDataFrame([(3, "Q1: " + sentence(50, 20)), (12, "tiny item"), (4, "..."), (None, None)], "item_id long, text string")
    text = "É start! " + sentence(50, 20).upper().replace(" ", " -- ") + " end. Tiny, ITEM"
    docs = spark.createDataFrame([(1, text), (2, "tiny"), (3, None), (4, "")], "doc_id long, text string")
    hits = {r.doc_id: r.h for r in docs.select("doc_id", decontamination.benchmark_hits(F.col("text"), items).alias("h")).collect()}
    assert (hits[1].n_words, hits[1].n_hit, hits[1].item_ids) == (25, 22, ["12", "3"])
    assert text[hits[1].spans[0].start:hits[1].spans[0].end] == sentence(50, 20).upper().replace(" ", " -- ")
    assert [tuple(hits[i][:2]) for i in (2, 3, 4)] == [(1, 0), (0, 0), (0, 0)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [2, 3, 4]
    with pytest.raises(ValueError, match="limit"):
        decontamination.benchmark_hits(F.col("text"), items, max_bytes=5)


def test_archives_survive_a_round_trip_and_damage(spark, tmp_path):
    pages = spark.createDataFrame([(5, "u5", "same"), (2, "u2", "same"), (3, None, None), (9, "u 9\n", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
                                   (4, "u4", "")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/w")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert {i: (r.type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        2: ("response", None, 4), 5: ("revisit", 2, 4), 3: ("response", None, 0), 4: ("revisit", 3, 0), 9: ("response", None, 23)}
    assert bytes(rows[9].payload).decode() == "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    records = [warc.build_record(i, None, bytes([i]) * 500, None, "2020-01-01T00:00:00Z") for i in range(6)]
    for parts in (records, [gzip.decompress(r) for r in records]):
        data = b"".join([*parts[:2], parts[2][:-40], parts[3], b"noise", *parts[4:]])  # deliberately damaged
        found = list(warc.salvage(data))
        assert [r["page_id"] for r in found if "problem" not in r] == [0, 1, 3, 4, 5]
        assert sum(r["length"] for r in found) == len(data) and sum("problem" in r for r in found) == 2


def test_records_of_one_member_are_all_salvaged():
    records = [gzip.decompress(warc.build_record(i, None, b"page %d" % i, None, "1970-01-01T00:00:00Z")) for i in range(6)]
    quoting = gzip.decompress(warc.build_record(9, None, b"it said: " + records[0], None, "1970-01-01T00:00:00Z"))
    damaged = quoting.replace(b"it said", b"it SAID")  # deliberately no longer matches its digest
    for data in (gzip.compress(b"".join([*records[:3], damaged, *records[3:]])), b"".join([*records[:3], damaged, *records[3:]])):
        rows = list(warc.salvage(data))
        assert [r.get("page_id") for r in rows] == [0, 1, 2, None, 3, 4, 5]
        assert rows[3]["problem"] == "the payload doesn't match its digest"


def test_token_counts_match_a_plain_search(spark, docs, texts, empty):
    pieces = load_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")

    def plain(word: bytes) -> int:
        best = [(0.0, 0)]
        for e in range(1, len(word) + 1):
            best.append(max((best[s][0] + pieces[word[s:e]], best[s][1] + 1) for s in range(e) if word[s:e] in pieces))
        return best[-1][1]

    want = Counter((i, sum(plain(b" " + w) for w in (t or "").encode().split())) for i, t in texts)
    assert Counter(tuple(r) for r in docs.select("doc_id", token_counts.count_tokens(F.col("text"), pieces)).collect()) == want


def test_long_pieces_count_as_one_token():
    counter = token_counts.PrefixCounter(load_pieces(f"{TOKENIZERS}/piece_bpe_32k.model"))
    assert list(counter.count(["населения"])) == [1]  # 19 bytes with its space


def test_lattice_sums_all_segmentations():
    pieces = {b"a": 0.2, b"b": 0.3, b"ab": 0.1, b"ba": 0.05, b"aba": 0.02}
    lattice, used = Lattice.of(list(pieces)), np.zeros(5)
    got = lattice.log_probabilities([b"aba", b"b"], np.log(list(pieces.values())), used)
    aba = 0.2 * 0.3 * 0.2 + 0.1 * 0.2 + 0.2 * 0.05 + 0.02
    assert np.allclose(np.exp(got), [aba, 0.3]) and math.isclose(used[4], 0.02 / aba)


def test_language_model_figures(docs, texts, empty):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    train = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    count = Counter(w for i, t in texts if i is not None and i % 2 == 0 for w in [*(t or "").encode().lower().split(), None])
    total, kinds = sum(count.values()), len(count)
    want = Counter()
    for i, t in texts:
        words = [*(t or "").encode().lower().split(), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        want[i, len(words), sum(count[w] > 0 for w in words), total, round(base, 6)] += 1
    rows = lattice_lm.score_texts(docs, train, path).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(math.isfinite(r.score) and r.score <= 0 for r in rows)
    assert lattice_lm.score_texts(empty, train, path).count() == 0


def test_text_probabilities_sum_to_one_at_most(spark):
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)]
    lines = ["", *words, *(f"{a} {b}" for a in words[:30] for b in words[:30])]
    learned = [(-k, t) for k, t in enumerate(["a ab", "ab", "bab a", "a"], 1)]
    docs = spark.createDataFrame([*enumerate(lines), *learned], "doc_id long, text string")
    rows = lattice_lm.score_texts(docs, F.col("doc_id") < 0, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    chance = {r.doc_id: 10 ** r.score for r in rows if r.doc_id >= 0}
    assert len(chance) == len(lines) and 0.3 < sum(chance.values()) <= 1
    assert chance[lines.index("ab")] > chance[lines.index("bb")] > 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 12)).astype(np.float32)
    x[100:200] = x[:100] + 0.12 * rng.normal(size=(100, 12))
    x[200:230] = x[5]
    rows = [(i, v.tolist(), i % 2 if i < 290 else None) for i, v in enumerate(x)]
    rows += [(300, None, 1), (301, [0.0] * 12, 1), (302, [math.nan] + [1.0] * 11, 1), (303, [1.0, 2.0], 1), (304, [2.0, 4.0], 1), (305, [], 0)]
    found = vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).collect()
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    near[290:] = near[:, 290:] = False
    np.fill_diagonal(near, False)
    part = np.arange(300)
    for _ in range(300):
        part = np.minimum(part, np.where(near, part, 999).min(1))
    links = [*near.sum(1).tolist(), 0, 0, 0, 1, 1, 0]
    parts = [*part.tolist(), 300, 301, 302, 303, 303, 305]
    assert sorted(tuple(r) for r in found) == [(i, links[i], parts[i], parts[i] == i) for i in range(306)]


@pytest.mark.parametrize(("module", "column", "folds", "held"), [(toxicity, "toxic", 3, 1), (quality, "quality", 5, 0)])
def test_classifiers_tell_held_out_texts_apart(spark, module, column, folds, held):
    def text(i: int) -> str:
        words = sentence(i, 60).split()
        if i % 4 == 0:  # made-up insults, or words with signs
            words = [w + "%%%" for w in words] if column == "quality" else [*words[:30], "grumblefink", *words[30:]]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int((i % 4 == 0) == (column == "toxic"))) for i in range(600)] + [(601, None)], f"doc_id long, {column} int")
    model = module.fit_on_labels(docs, labels)
    score = module.toxicity_score if column == "toxic" else module.quality_score
    rows = docs.union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema)).select("doc_id", score(F.col("text"), model).alias("s")).collect()
    known = {r.doc_id: r.s for r in rows}
    out = [i for i in range(600) if zlib.crc32(str(i).encode()) % folds == held]
    good = [known[i] for i in out if (i % 4 == 0) == (column == "toxic")]
    assert min(good) > max(known[i] for i in out if (i % 4 == 0) != (column == "toxic"))
    assert 0 <= known[-1] == known[-2] <= 1
    none = module.fit_on_labels(docs, labels.limit(0))
    assert 0 <= docs.select(score(F.col("text"), none)).first()[0] <= 1


@pytest.mark.parametrize(("module", "column"), [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_are_fitted_by_few_jobs(spark, module, column):
    docs = spark.createDataFrame([(i, sentence(i, 20)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], f"doc_id long, {column} int")
    assert 0 < jobs_of(spark, lambda: module.fit_on_labels(docs, labels)) < 15


def test_toxicity_counts_repeated_words(spark, monkeypatch):
    def text(i: int) -> str:  # a made-up insult, once in harmless texts and three times in toxic ones
        words = sentence(i, 60).split()
        for k in range(3 if i % 4 == 0 else 1):
            words.insert(15 * k + 10, "grumblefink")
        return " ".join(words)

    rows = spark.createDataFrame([(text(i), int(i % 4 == 0)) for i in range(400)], "text string, label int")
    model = toxicity.fit_toxicity(rows)
    new = pa.array([text(i) for i in range(400, 500)])
    scores = model.scores(new)
    assert scores[::4].min() > max(scores[k::4].max() for k in (1, 2, 3))
    monkeypatch.setattr(toxicity, "_SLICE_BYTES", 100)  # now each text is read in several slices
    assert np.allclose(model.scores(new), scores)


def test_toxicity_model_holds_only_features_that_tell(spark):
    # made-up insults in every fourth text
    rows = spark.createDataFrame([(sentence(i, 20) + " grumblefink" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)],
                                 "text string, label int")
    model = toxicity.fit_toxicity(rows, features=100)
    assert 0 < len(model.weights) <= 100
