"""Pack tokenized documents into sequences of equal length with little padding.

Pieces are counted by length; shallow combinations of lengths that fill a sequence
are enumerated, and non-negative least squares finds how often each should be used so
that together they use up the histogram. Only the histogram reaches the driver: its
size depends on the sequence length, never on the number of documents.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.numbering import number_rows

SEQUENCE_TOKENS = 2048
END_ID = 1
GRANULE = 8  # lengths are counted in steps of so many tokens
_CACHED_WORDS = 400_000
_TEXTS_HELD = 256
_BUNDLES = 8  # bundles of short pieces in a sequence

# Words of printable ASCII (but no apostrophe) and Western letters are cut into letters, single
# digits and other signs here, which is much faster than the tokenizer's own rules and the same.
_LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(f"[!-&(-~{_LETTERS}{_LETTERS[1:-1].upper()}]+")
_PARTS = re.compile(f"[a-z{_LETTERS}]+|[0-9]|[^a-z0-9{_LETTERS}]+")

class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, for tokenizers that never
    join text across white space: each distinct word is encoded once and remembered."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = {ord(c): level.pre_tokenize_str(c)[0][0] for c in _LETTERS}
        self._known: dict[bytes, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(self._known) > _CACHED_WORDS:  # common words came first; they stay
            self._known = dict(islice(self._known.items(), _CACHED_WORDS // 2))
        known = self._known
        for word in set(words).difference(known):
            known[word] = self._encode(word)
        return b"".join([known[w] for w in words])

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if _PLAIN.fullmatch(text) and "<|" not in text:
            if len(parts := _PARTS.findall(text.lower())) > 1:
                return b"".join([self._known.get(p) or self._part(p) for p in map(str.encode, parts)])
            ids = [t.id for t in self._model.tokenize(text.lower().translate(self._as_bytes))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, word: bytes) -> bytes:
        self._known[word] = ids = self._encode(word)
        return ids


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS,
                 with_ids: bool = True) -> DataFrame:
    """Tokenize the texts of ``docs`` (doc_id, text) and cut them into pieces of at most ``size`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length, ids_crc32, doc_tokens
    and, if asked for, ids (unsigned little-endian 32-bit token ids). A text is tokenized whole and
    followed by ``end_id``, so a null or empty text is one piece of one token. The file is read
    here and sent to the tasks, which need no copy of it. A task holds a few texts' tokens at a
    time, and lets go of its tokenizer when it ends.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * size
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    types = [docs.schema["doc_id"].dataType.simpleString(), *["long"] * 4, *(["binary"] if with_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_HELD):
                texts = batch.slice(at, _TEXTS_HELD)
                owner, rows = [], []
                for i, text in enumerate(texts["text"]):
                    ids = encode(text.as_py()) + end
                    for start in range(0, len(ids), step):
                        piece = ids[start:start + step]
                        owner.append(i)
                        rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[:len(names) - 1])
                columns = [pa.array(c, pa.binary() if isinstance(c[0], bytes) else pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([texts["doc_id"].take(pa.array(owner)), *columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)))


def non_negative_least_squares(parts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 of each combination that minimise |A x - target| (active-set method).

    Row k of ``parts`` lists the bins that combination k takes one piece from (-1: none);
    column k of A counts them.
    """
    bins = len(target)

    def column(k: int) -> np.ndarray:
        return np.bincount(parts[k][parts[k] >= 0], minlength=bins).astype(float)

    x = np.zeros(len(parts))
    used: list[int] = []
    columns = np.zeros((bins, 0))
    left = target.astype(float)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * bins):
        gain = np.append(left, 0.0)[parts].sum(1)
        gain[used] = -np.inf
        best = int(np.argmax(gain)) if len(gain) else -1
        if best < 0 or gain[best] <= tolerance:
            break
        used.append(best)
        columns = np.column_stack([columns, column(best)])
        while True:
            square = columns.T @ columns + 1e-9 * np.eye(len(used))  # combinations may overlap
            solved = np.linalg.solve(square, columns.T @ target)
            if (solved > tolerance).all():
                x[used] = solved
                break
            now = x[used]
            low = solved <= tolerance
            step = np.min(now[low] / np.maximum(now[low] - solved[low], 1e-300))
            now = now + step * (solved - now)
            keep = (now > tolerance) & ~(low & (now <= tolerance))
            keep[np.argmin(np.where(low, now, np.inf))] = False
            x[used] = np.where(keep, now, 0.0)
            used, columns = [u for u, k in zip(used, keep, strict=True) if k], columns[:, keep]
            if not used:
                break
        left = target - columns @ x[used]
    return x


def plan_sequences(counts: np.ndarray, depth: int = 3) -> list[tuple[list[int], int]]:
    """[(bins in one sequence, repeats)] that use every counted piece exactly once.

    ``counts[b]`` pieces have length b + 1; a sequence holds ``len(counts)`` in all.
    """
    room, left = len(counts), counts.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []

    def use(bins: list[int], repeats: int) -> None:
        if repeats > 0:
            plan.append((bins, repeats))
            np.subtract.at(left, bins, repeats)

    use([room - 1], int(left[room - 1]))
    lengths = np.flatnonzero(left) + 1
    parts = _fillings(lengths, room, depth)
    if len(parts):
        for k in np.argsort(-(x := non_negative_least_squares(parts - 1 * (parts > 0) - (parts == 0), left)), kind="stable"):
            bins = [int(p) - 1 for p in parts[k] if p > 0]
            use(bins, min(int(round(x[k])), *(int(left[b]) // bins.count(b) for b in bins)))
    while left.any():  # what rounding left: longest first, filled with the longest that fit
        bins, space = [], room
        spare = left.copy()
        while len(fits := np.flatnonzero(spare[:space])):
            take = min(int(spare[fits[-1]]), space // (int(fits[-1]) + 1))
            bins += [int(fits[-1])] * take
            spare[fits[-1]] -= take
            space -= take * (int(fits[-1]) + 1)
        use(bins, min(int(left[b]) // bins.count(b) for b in set(bins)))
    return plan


def _fillings(lengths: np.ndarray, room: int, depth: int) -> np.ndarray:
    """All multisets of at most ``depth`` of the lengths that sum to ``room``, padded with 0."""
    there = np.zeros(room + 1, bool)
    there[lengths] = True
    found, heads = [], np.zeros((1, 0), np.int64)
    for k in range(1, depth + 1):
        rest = room - heads.sum(1)
        last = heads[:, -1] if k > 1 else np.ones(1, np.int64)
        ok = (rest >= last) & there[np.maximum(rest, 0)]
        full = np.column_stack([heads[ok], rest[ok]])
        found.append(np.pad(full, ((0, 0), (0, depth - k))))
        grown = np.repeat(np.arange(len(heads)), len(lengths))
        nxt = np.tile(lengths, len(heads))
        ok = (nxt >= last[grown]) & (nxt <= rest[grown] - nxt)
        heads = np.column_stack([heads[grown[ok]], nxt[ok]])
    return np.concatenate(found)


def _slots(sizes: dict[int, int], size: int, granule: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where every piece goes: (bin, pieces in a bundle, from bundle, to bundle, first sequence, slot).

    ``sizes`` counts pieces by bin; bin -n holds the short pieces of exactly n tokens, which are
    bundled before they are packed, bin b the longer ones of b + 1 granules.
    """
    counts = np.zeros(-(-size // granule), np.int64)
    waiting: dict[int, list[tuple[int, int, int, int]]] = {}  # (bin, pieces in a bundle, first bundle, bundles)

    def add(place: int, name: int, each: int, first: int, bundles: int) -> None:
        if bundles:
            counts[place] += bundles
            waiting.setdefault(place, []).append((name, each, first, bundles))

    for name, n in sorted(sizes.items()):
        if name >= 0:
            add(name, name, 1, 0, n)
        else:
            each = size // _BUNDLES // -name
            full, rest = divmod(n, each)
            add(-(name * each // granule) - 1, name, each, 0, full)
            add(-(name * rest // granule) - 1, name, each, full, min(rest, 1))
    first, slots = 0, []
    for bins, repeats in plan_sequences(counts):
        for slot, place in enumerate(bins):
            done = 0
            while done < repeats:
                name, each, start, bundles = waiting[place].pop()
                take = min(bundles, repeats - done)
                slots.append((name, each, start, start + take, first + done, slot))
                done += take
                if take < bundles:
                    waiting[place].append((name, each, start + take, bundles - take))
        first += repeats
    return slots


def pack(pieces: DataFrame, length: str, size: int = SEQUENCE_TOKENS, granule: int = GRANULE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens.

    Pieces of a sequence lie side by side from offset 0 and hold at most ``size`` tokens
    together. Lengths are rounded up to the granule when combinations are counted, so a
    full sequence is padded by less than a granule a piece; pieces up to a sixteenth of a
    sequence are first bundled with others of their exact length, so that they waste no
    more. Pieces of equal length are interchangeable: each gets a number within its length,
    and the plan says which sequence that number goes to. An empty table stays empty. Pass
    narrow rows; input columns of the same names are replaced.
    """
    spark = pieces.sparkSession
    own = F.col(length)
    binned = pieces.withColumn("__bin", F.when(own <= size // _BUNDLES // 2, -own).otherwise(F.ceil(own / granule) - 1).cast("int"))
    ranked = number_rows(binned, "__bin", "__rank").checkpoint()
    sizes = {b: n for b, n in ranked.groupBy("__bin").count().collect()}  # a row for each length, at most size / granule
    plan = spark.createDataFrame(_slots(sizes, size, granule),
                                 "__b int, __each int, __from bigint, __to bigint, __first bigint, __slot int")
    before = Window.partitionBy("sequence_id").orderBy("__slot", "__rank").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.join(F.broadcast(plan), F.expr("__bin = __b AND __rank div __each >= __from AND __rank div __each < __to")) \
        .withColumn("sequence_id", F.expr("__first + __rank div __each - __from")) \
        .withColumn("offset", F.coalesce(F.sum(length).over(before), F.lit(0)).cast("long")) \
        .select(*(c for c in pieces.columns if c not in ("sequence_id", "offset")), "sequence_id", "offset")


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack the texts of ``docs`` (doc_id, text).

    One row a piece: doc_id, start (the document's tokens before it), length, ids_crc32
    (of its ids), doc_tokens (with the end id), sequence_id, offset. The default
    tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, with_ids=False), "length")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; see :func:`pack_texts`."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"))
