"""Rank all documents for stated queries with the Best Position Algorithm.

A document's score sums an impact for each query term. Every task builds impact lists of its own
documents, one a term, highest impact first, and reads them side by side. A document met in one
list is looked up in all others at once, which also marks its places there. A list's best position
is the last one before its first unmarked place: no unmet document can have a higher impact in it.
Reading ends when the impacts at the best positions sum to less than the last kept score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import terms

BLOCK_BYTES = 2 << 20  # query text that the workers hold at a time
_POSTINGS = 1 << 21  # (document, term) pairs whose lists are built at a time
_FIRST_DEPTH = 32
_NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id, which comes last among ties


def _term_counts(batch: pa.RecordBatch, known: dict[bytes, int]) -> Iterator[tuple[int, Counter]]:
    """(terms, occurrences of each known term) of each text."""
    for text in batch["text"]:
        found = terms(text.as_py())
        counts = Counter(map(known.get, found))
        counts.pop(None, None)
        yield len(found), counts


def _statistics(docs: DataFrame, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each known term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, holding = np.zeros(2, np.int64), np.zeros(len(known), np.int64)
        for batch in batches:
            for n, counts in _term_counts(batch, known):
                totals += (n > 0, n)
                holding[list(counts)] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], held]), pa.int64()),
                                          pa.array(np.concatenate([totals, holding[held]]))], names=["term", "n"])

    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(len(known))], np.int64)


class ImpactLists:
    """Places of documents by falling impact, for each term, with direct access by document."""

    def __init__(self, docs: np.ndarray, term: np.ndarray, impact: np.ndarray):
        """``docs`` must rise."""
        by_doc = np.argsort(term, kind="stable")
        ranked = np.lexsort((-impact, term))
        place = np.empty(len(ranked), np.int64)
        place[ranked] = np.arange(len(ranked))
        names, starts = np.unique(term[by_doc], return_index=True)
        self._spans = {int(t): slice(a, b) for t, a, b in
                       zip(names, starts, np.append(starts, len(term))[1:], strict=True)}
        self._docs, self._impact, self._place = docs[by_doc], impact[by_doc], place[by_doc]
        self._ranked_docs, self._ranked_impact = docs[ranked], impact[ranked]

    def search(self, query: Counter, doc_ids: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) among ``best`` and all documents here that score above 0."""
        spans = [(self._spans[t], times) for t, times in query.items() if t in self._spans]
        marked = [np.zeros(s.stop - s.start + 1, bool) for s, _ in spans]  # the last place stays unmarked
        reached, met = [0] * len(spans), np.zeros(len(doc_ids), bool)
        depth, step = 0, _FIRST_DEPTH
        while spans:
            read = np.unique(np.concatenate([self._ranked_docs[s][depth:depth + step] for s, _ in spans]))
            fresh = read[~met[read]]
            met[fresh] = True
            scores, bound = np.zeros(len(fresh), np.int64), 0
            for i, (s, times) in enumerate(spans):
                docs = self._docs[s]
                at = np.minimum(np.searchsorted(docs, fresh), len(docs) - 1)
                there = docs[at] == fresh
                scores[there] += times * self._impact[s][at[there]]
                marked[i][self._place[s][at[there]] - s.start] = True
                reached[i] += int(np.argmin(marked[i][reached[i]:]))
                if reached[i] < len(docs):
                    bound += times * int(self._ranked_impact[s][reached[i] - 1])
            best = _best(np.append(best[0], scores[scores > 0]), np.append(best[1], doc_ids[fresh[scores > 0]]), k)
            if bound == 0 or len(best[0]) == k and bound < best[0][-1]:
                break  # an unmet document that ties with the last kept one may have a smaller id
            depth, step = depth + step, 2 * step
        return best


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:k]
    return scores[first], ids[first]


def _search(docs: DataFrame, queries: list[Counter], known: dict[bytes, int], k: int) -> DataFrame:
    """(query, doc_id, score): each task's ``k`` best documents for each query."""
    total, length, holding = _statistics(docs, known)
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[ImpactLists, np.ndarray]]:
        ids, sizes, found, often, held = [], [], [], [], 0

        def build() -> tuple[ImpactLists, np.ndarray]:
            doc = np.repeat(np.arange(len(ids)), [len(f) for f in found])
            term, tf = np.concatenate(found), np.concatenate(often)
            m = 25 + 75 * np.array(sizes, np.int64) * total // max(length, 1)
            return (ImpactLists(doc, term, weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))),
                    np.array(ids, np.int64))

        for batch in batches:
            numbers = batch["doc_id"].fill_null(_NO_ID).to_pylist()
            for doc_id, (n, counts) in zip(numbers, _term_counts(batch, known), strict=True):
                if counts:
                    ids.append(doc_id)
                    sizes.append(n)
                    found.append(np.fromiter(counts.keys(), np.int64, len(counts)))
                    often.append(np.fromiter(counts.values(), np.int64, len(counts)))
                    held += len(counts)
                if held >= _POSTINGS:
                    yield build()
                    ids, sizes, found, often, held = [], [], [], [], 0
        if ids:
            yield build()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for index, ids in lists(batches):
            best = [index.search(q, ids, b, k) for q, b in zip(queries, best, strict=True)]
        query = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        ids = np.concatenate([none, *(i for _, i in best)])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == _NO_ID),
                                          pa.array(np.concatenate([none, *(s for s, _ in best)]))],
                                         names=["query", "doc_id", "score"])

    return docs.mapInArrow(rank, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` highest-scoring documents for each item, all if fewer score above 0.

    ``docs`` holds doc_id (whole number) and text, ``items`` item_id and text; other columns are
    ignored. Terms are weighed by rarity and damped by repetition and by the document's length.
    Texts are read whole. A null or empty text has no terms and finds or is found by nothing.
    Equal scores go by the smaller doc_id, a missing one last; repeated ids are separate documents.
    Items that share an id are one item with the terms of all.

    Items go to the workers in blocks of about ``block_bytes`` of text, so any number of them
    works; documents are read twice for each block and never shuffled, only their best scores are.

    Columns: item_id, rank (from 1), doc_id, score.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts: dict = {}
        for item_id, text in part.select("item_id", "text").collect():
            texts.setdefault(item_id, Counter()).update(terms(text))
        known = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
        queries = [Counter({known[t]: n for t, n in c.items()}) for c in texts.values()]
        names = spark.createDataFrame(list(enumerate(texts)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        hits = _search(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), queries, known, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found.append(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                     .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item; see :func:`rank_documents`."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


RANKED_DOCUMENTS_SQL = r"""
WITH d AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d GROUP BY ALL),
len AS (SELECT doc_id, count(*) AS n FROM d GROUP BY ALL),
stat AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM len),
w AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM tf, stat GROUP BY term),
q AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
s AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + 75 * n * docs // terms))))::BIGINT AS score
  FROM q JOIN tf USING (term) JOIN w USING (term) JOIN len USING (doc_id), stat
  GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
