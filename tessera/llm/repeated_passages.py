"""Remove passages that an earlier document already holds, by level-wise doubling.

A run of words can only repeat if the shorter runs inside it do. So short runs are compared
first, and only what repeats at one length is extended to about twice that length, until the
wanted length is reached or nothing is left. Below the wanted length one run stands for several:
of the runs inside each longer one, that with the smallest hash is compared. Equal passages
choose equal runs, so nothing is missed and only about a quarter of the runs travels.

Documents lie in blocks of a few megabytes, and each block sends a run's hash once, however often
it holds the run. A passage that a third of all documents share is therefore no hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import run_hashes, word_hashes

PASSAGE_WORDS = 13
_FIRST_LENGTH = 7  # shorter runs repeat almost everywhere
_BLOCK_BYTES = 8 << 20
_NO_ID = np.iinfo(np.int64).max  # a missing doc_id comes after all others

_SENT = "bucket int, block int, keys binary, facts binary"
_ANSWER = "block int, keys binary"
_KEPT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def doubling_lengths(words: int, first: int = _FIRST_LENGTH) -> list[int]:
    """Lengths that end at ``words``, each at most twice the one before."""
    lengths = [words]
    while lengths[0] > first:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


class _Block:
    """The words of a block of documents, which stand in order of their ids."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.set_column(docs.column_names.index("doc_id"), "doc_id", docs["doc_id"].fill_null(_NO_ID)) \
            .sort_by("doc_id")
        self.ids = self.docs["doc_id"].to_numpy()
        self.words, self.starts = word_hashes(pa.concat_arrays(self.docs["text"].chunks), fold_case=False)
        self.text = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all runs of ``size`` words, which of them lie in one text)."""
        runs = run_hashes(self.words, size)
        return runs, self.text[:len(runs)] == self.text[size - 1:]

    def delegates(self, size: int, longer: int) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``longer`` words the smallest hash of a run of ``size`` in it; which are in one text."""
        least, reach, want = run_hashes(self.words, size), 1, longer - size + 1
        while reach < want:
            step = min(reach, want - reach)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            reach += step
        return least, self.text[:len(least)] == self.text[longer - 1:]


def _keys(answers: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(answers["keys"].to_pylist()), np.uint64)


def _by_bucket(block: int, buckets: np.ndarray, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
    order = np.argsort(buckets, kind="stable")
    names, starts = np.unique(buckets[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(names) else []
    return pa.table({"bucket": pa.array(names, pa.int32()), "block": pa.array([block] * len(names), pa.int32()),
                     "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                     "facts": pa.array([facts[p].tobytes() for p in parts], pa.binary())})


def _by_block(rows: pa.Table, keys: np.ndarray, chosen: np.ndarray) -> pa.Table:
    """The chosen keys of each row, addressed to the block it came from."""
    ends = np.cumsum([len(k) // 8 for k in rows["keys"].to_pylist()])[:-1]
    parts = [k[c].tobytes() for k, c in zip(np.split(keys, ends), np.split(chosen, ends), strict=True)]
    return pa.table({"block": rows["block"], "keys": pa.array(parts, pa.binary())})


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stable order by key, start of each group of equal keys in it, group of each key)."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def _candidates(block: _Block, answers: pa.Table | None, before: int, size: int) -> np.ndarray:
    """Which runs of ``size`` words may repeat, since their delegates of the length before do."""
    if answers is None:
        return np.ones(max(0, len(block.words) - size + 1), bool)
    delegates, _ = block.delegates(before, size)
    return np.isin(delegates, _keys(answers))


def _send_delegates(docs: pa.Table, answers: pa.Table | None, before: int, size: int, longer: int, buckets: int) -> pa.Table:
    """Runs of ``size`` words that stand for longer ones, with a mark if several documents here hold them."""
    block, number = _Block(docs), docs["block"][0].as_py()
    delegates, inside = block.delegates(size, longer)
    if answers is not None:
        runs, _ = block.runs(size)
        inside &= np.isin(delegates, runs[_candidates(block, answers, before, size)])
    keys, text = delegates[inside], block.text[:len(inside)][inside]
    order, starts, _ = _groups(keys)
    ends = np.append(starts, len(keys))[1:] - 1
    several = block.ids[text[order[starts]]] != block.ids[text[order[ends]]]
    keys = keys[order[starts]]
    return _by_bucket(number, (keys % np.uint64(buckets)).astype(np.int64), keys, several)


def _match_repeated(rows: pa.Table) -> pa.Table:
    """Runs that at least two documents hold."""
    keys, several = _keys(rows), np.frombuffer(b"".join(rows["facts"].to_pylist()), bool)
    _, starts, group = _groups(keys)
    held = np.bincount(group, minlength=len(starts)) + np.bincount(group, several, len(starts))
    return _by_block(rows, keys, held[group] > 1)


def _send_runs(docs: pa.Table, answers: pa.Table | None, before: int, size: int, buckets: int) -> pa.Table:
    """Runs of the wanted length that may repeat, with the first document here that holds each."""
    block, number = _Block(docs), docs["block"][0].as_py()
    runs, inside = block.runs(size)
    inside &= _candidates(block, answers, before, size)
    delegates = block.delegates(before, size)[0] if answers is not None else runs
    keys, text, bucket = runs[inside], block.text[:len(inside)][inside], delegates[inside] % np.uint64(buckets)
    order, starts, _ = _groups(keys)
    first = order[starts]
    return _by_bucket(number, bucket[first].astype(np.int64), keys[first], block.ids[text[first]])


def _match_earlier(rows: pa.Table) -> pa.Table:
    """Runs that a document outside the block holds earlier than any inside."""
    keys, first = _keys(rows), np.frombuffer(b"".join(rows["facts"].to_pylist()), np.int64)
    order, starts, group = _groups(keys)
    least = np.minimum.reduceat(first[order], starts) if len(keys) else first
    return _by_block(rows, keys, first > least[group])


def _remove(docs: pa.Table, answers: pa.Table, size: int) -> pa.Table:
    """Texts without the words of runs that an earlier document holds."""
    block = _Block(docs)
    runs, inside = block.runs(size)
    at = np.flatnonzero(inside)
    keys, text = runs[at], block.text[at]
    order, starts, group = _groups(keys)
    distinct = keys[order[starts]]
    earlier = np.isin(distinct, _keys(answers))[group] | (block.ids[text] > block.ids[text[order[starts]]][group])
    change = np.zeros(len(block.words) + 1, np.int64)
    np.add.at(change, at[earlier], 1)
    np.add.at(change, at[earlier] + size, -1)
    keep = np.cumsum(change[:-1]) == 0
    texts, spans = [], []
    for text, a, b in zip(block.docs["text"], block.starts[:-1].tolist(), block.starts[1:].tolist(), strict=True):
        kept, words = keep[a:b], (text.as_py() or "").encode("utf-8", "replace").split()
        edges = np.flatnonzero(np.diff(np.concatenate([[True], kept, [True]]))).tolist()
        texts.append(b" ".join(compress(words, kept.tolist()) if edges else words).decode("utf-8"))
        spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
    kept_before = np.append(0, np.cumsum(keep))
    sizes = np.diff(block.starts)
    return pa.table({"doc_id": pa.array(block.ids, mask=block.ids == _NO_ID), "text": texts, "n_words": sizes,
                     "n_removed": sizes - np.diff(kept_before[block.starts]), "removed": pa.array(spans, _SPANS)})


def remove_repeats(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every run of ``words`` words that also starts in a document with a smaller doc_id.

    ``docs`` holds doc_id (whole number) and text; other columns are ignored. Words are parted by
    ASCII white space and compared as they are. Runs are judged on the given texts, not on what is
    left of them, so of equal passages the one in the first document stays. Shorter texts and null
    or empty ones lose nothing. A row without doc_id comes after all others, and rows that share
    an id (or have none) don't take words from each other.

    Columns: doc_id, text (the words that stay, one space between), n_words, n_removed, removed
    (runs of removed words as word numbers from 0, end exclusive).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // _BLOCK_BYTES) or 1
    buckets = -(-blocks // 4)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text")

    def ask(send: Callable, match: Callable, answers: DataFrame | None) -> DataFrame:
        return _run(dealt, answers, send, _SENT).groupBy("bucket").applyInArrow(match, _ANSWER)

    answers, before = None, 0
    lengths = doubling_lengths(words)
    for length, longer in zip(lengths, lengths[1:]):
        answers = ask(partial(_send_delegates, before=before, size=length, longer=longer, buckets=buckets),
                      _match_repeated, answers)
        before = length
    answers = ask(partial(_send_runs, before=before, size=words, buckets=buckets), _match_earlier, answers)
    return _run(dealt, answers, partial(_remove, size=words), _KEPT)


def _run(dealt: DataFrame, answers: DataFrame | None, function: Callable, schema: str) -> DataFrame:
    """Run a function on each block of documents and the answers for it, if there are any yet."""
    def alone(docs: pa.Table) -> pa.Table:
        return function(docs, None)

    def both(docs: pa.Table, answers: pa.Table) -> pa.Table:
        return function(docs, answers)

    if answers is None:
        return dealt.groupBy("block").applyInArrow(alone, schema)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


def deduplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are gone.

    Columns: doc_id, n_words, n_removed, kept_sha256 (of the remaining words with single spaces).
    """
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
