"""Count each text's tokens under a unigram subword vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.unigram import load_pieces

_CACHED_WORDS = 500_000


class PrefixCounter:
    """Tokens in the most probable segmentation of each word.

    The distinct new words of a batch form a trie, walked in sorted order: the best score
    of every prefix stays on the path from the root, so words that share a prefix compute
    it once. Only the count where a word ends is kept.
    """

    def __init__(self, pieces: dict[bytes, float]):
        self._pieces = pieces
        self._longest = max(map(len, pieces))
        self._ends: dict[bytes, int] = {}

    def add(self, words: Iterable[bytes]) -> None:
        """Learn the counts of words that aren't known yet."""
        pieces, longest = self._pieces, self._longest
        path, last = [(0.0, 0)], b""
        for word in sorted(words):
            text = b" " + word
            shared = len(os.path.commonprefix((last, text)))
            del path[shared + 1:]
            for end in range(len(path), len(text) + 1):
                best, tokens = -1e300, 0
                for start in range(max(0, end - longest), end):
                    score = pieces.get(text[start:end])
                    if score is not None and path[start][0] + score > best:
                        best, tokens = path[start][0] + score, path[start][1] + 1
                path.append((best, tokens))
            self._ends[word], last = path[-1][1], text

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of each text; a null or empty text has none."""
        if len(self._ends) > _CACHED_WORDS:  # common words came first; they stay
            self._ends = dict(islice(self._ends.items(), _CACHED_WORDS // 2))
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        self.add({w for words in split for w in words}.difference(self._ends))
        ends = self._ends
        return [sum([ends[w] for w in words]) for words in split]


def count_tokens(text: Column, pieces: dict[bytes, float], step: int = 1000) -> Column:
    """The number of tokens of each whole text (words end at ASCII white space)."""

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(pieces)
        for batch in batches:
            yield pa.array([n for i in range(0, len(batch), step)
                            for n in counter.count(batch.slice(i, step).to_pylist())], pa.int64())

    return count(text)


def count_document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) of all documents.

    The default vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", count_tokens(F.col("text"), pieces).alias("n_tokens"))
