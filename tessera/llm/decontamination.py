"""Find benchmark questions and answers inside documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WINDOW_WORDS = 13
MAX_BENCHMARK_BYTES = 256 << 20

# A-Z become a-z; every ASCII byte that is neither letter nor digit becomes a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
_HITS = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:int,end:int>>>"
_HITS_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                         ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _joined(words: list[bytes]) -> str:
    """Words between single spaces; latin-1 keeps one character a byte for the automaton."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """All windows of ``window`` words of the items' texts; each leads to (words, item ids)."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            windows.setdefault(_joined(part), (len(part), set()))[1].update(() if item_id is None else (item_id,))
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, int, list[str], list[dict]]:
    """(words, words inside a found window, ids of found items, spans in the original text)."""
    words = _words(text)
    found = list(automaton.iter(_joined(words))) if words and len(automaton) else []
    if not found:
        return len(words), 0, [], []
    # ends[i]: where the space after word i lies in the joined text
    ends = np.cumsum([len(w) + 1 for w in words])
    step = np.zeros(len(words) + 1, np.int64)
    ids: set[str] = set()
    for at, (length, items) in found:
        last = int(np.searchsorted(ends, at))
        step[last - length + 1] += 1
        step[last + 1] -= 1
        ids |= items
    hit = np.flatnonzero(np.cumsum(step[:-1]) > 0)
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return len(words), len(hit), sorted(ids), _original_spans(text, runs)


def _original_spans(text: str, runs: list[np.ndarray]) -> list[dict]:
    """Character offsets (end exclusive) of runs of words in the text as it was given."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.frombuffer(raw.tobytes().translate(_NORMAL), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    character = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters before a byte
    return [{"start": int(character[edge[2 * r[0]]]), "end": int(character[edge[2 * r[-1] + 1]])}
            for r in runs]


def benchmark_hits(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                   window: int = WINDOW_WORDS, max_bytes: int = MAX_BENCHMARK_BYTES) -> Column:
    """A struct column: n_words, n_hit, item_ids (sorted), spans (original offsets).

    A window is ``window`` consecutive words of an item, or all words of a shorter one;
    a document's word is hit if it lies in any occurrence of a window. Null or empty
    texts have no words and no hits; items without words match nothing; an item
    without an id marks words but isn't listed. The benchmark goes whole to every
    worker, so its size is measured first and must be under ``max_bytes``; a larger one
    raises ValueError (scan with parts of it then). Each document is read once, and no
    document is shuffled.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; the limit is {max_bytes}")
    items = [tuple(r) for r in benchmark.select(F.col(item_id).cast("string"), item_text).distinct().collect()]

    @arrow_udf(_HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(items, window)
        for batch in batches:
            rows = (scan_text(automaton, x.as_py()) for x in batch)
            yield pa.array([dict(zip(_HITS_ARROW.names, r, strict=True)) for r in rows], _HITS_ARROW)

    return scan(text)


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words, and at least one, come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan all documents for benchmark passages.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the found item ids, sorted
    as text and comma-joined), contaminated.
    """
    hits = benchmark_hits(F.col("text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", hits.alias("h")).select(
        "doc_id", "h.n_words", "h.n_hit", F.size("h.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "h.item_ids"), 256).alias("items_sha256"),
        is_contaminated(F.col("h.n_words"), F.col("h.n_hit")).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without those that :func:`is_contaminated` marks; columns stay as they are."""
    hits = benchmark_hits(F.col(text), benchmark)
    return docs.where(~is_contaminated(hits["n_words"], hits["n_hit"]))
