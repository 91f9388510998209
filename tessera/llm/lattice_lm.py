"""Score texts by a word model that spells words through a lattice of subword pieces."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold
from tessera.llm.unigram import Lattice, load_pieces
from tessera.llm.words import text_buffer, word_places
from tessera.session import checkpoint_dir

BLOCK_BYTES = 16 << 20  # text scored by one task
_DISCOUNTS = [k / 20 for k in range(1, 20)]


def _block_words(table: pa.Table) -> pa.Table:
    """Distinct words of a block with their count in its training texts; the row without a
    word counts the ends of training texts."""
    texts = table.column("text").combine_chunks()
    train = table.column("train").to_numpy()
    h, start, end, offsets = word_places(texts)
    data = text_buffer(texts)[0]
    n = np.diff(np.searchsorted(start, offsets))
    key, first, which = np.unique(h, return_index=True, return_inverse=True)
    count = np.bincount(which, np.repeat(train, n), len(key)).astype(np.int64)
    raw = data.tobytes()
    words = [raw[a:b].lower() for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
    return pa.table({"block": pa.array(np.full(len(key) + 1, table.column("block")[0].as_py()), pa.int64()),
                     "key": np.append(key.view(np.int64), 0), "word": pa.array([*words, None], pa.binary()),
                     "n": np.append(count, int(train.sum()))})


def learn_pieces(words: DataFrame, pieces: dict[bytes, float], rounds: int = 2) -> np.ndarray:
    """Log-probabilities of the pieces, fitted to the distinct ``word`` values by expectation
    maximisation from the vocabulary's own scores. Piece counts are summed by Spark."""
    lattice, scores = Lattice.of(list(pieces)), np.array(list(pieces.values()))
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(now))
            for batch in batches:
                lattice.log_probabilities([b" " + w for w in batch.column(0).to_pylist()], now, used)
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_pydict({"piece": at.astype(np.int32), "n": used[at]})

        used = np.full(len(scores), 0.01)  # a piece that no word needs stays possible
        for r in words.select("word").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(
                F.sum("n").alias("n")).collect():  # at most a row for each piece
            used[r.piece] += r.n
        scores = np.log(used / used.sum())
    return scores


def score_texts(docs: DataFrame, train: Column, model_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score the whole texts of ``docs`` (doc_id, text); learn from the rows that ``train`` admits.

    The lattice of a word has an edge for each piece and, if training texts hold the word, one
    that spans it whole. The latter weighs n - d for n occurrences; what the discount d takes
    from all known words goes to spelling, shared out by the sum over all segmentations into
    pieces. A word ends where a piece begins with a space, so the spellings of all words sum
    to one at most, and so do the probabilities of all texts (words, then one end). The
    discount is the one that best predicts each training word from all others. Columns:
    doc_id, n_tokens (with the end), n_known (seen in training), train_tokens, base_score
    (word counts plus a half for each) and score, both log10. Null texts are empty. Without
    training texts only the spelling tells words apart.

    Texts are dealt into blocks of bounded size. Each block's distinct words get their
    figures by one join, so neither the vocabulary nor a common word meets in one task.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), train.cast("int").alias("train"),
                         F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(-(-size // block_bytes) or 1))
                         .cast("long").alias("block"))
    found = blocks.groupBy("block").applyInArrow(_block_words, "block long, key long, word binary, n long").checkpoint()
    words = found.groupBy("key").agg(F.sum("n").alias("n"), F.min("word").alias("word")).checkpoint()
    total, kinds, ends = words.agg(F.sum("n"), F.count_if(F.col("n") > 0),
                                     F.sum(F.when(F.col("word").isNull(), F.col("n")))).first()
    total, kinds, ends = total or 0, kinds or 0, ends or 0

    pieces = load_pieces(model_file)
    lattice, scores = Lattice.of(list(pieces)), learn_pieces(words.where("word IS NOT NULL AND n > 0"), pieces)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = lattice.log_probabilities([b" " + w for w in batch.column("word").to_pylist()], scores)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(p)], ["key", "n", "spelled"])

    spelled = words.where("word IS NOT NULL").select("key", "n", "word") \
        .mapInArrow(spell, "key long, n long, spelled double").checkpoint()
    known = max(kinds - (ends > 0), 0)

    def weight(n: Column, d: float) -> Column:
        return F.greatest(n - d, F.lit(0.0)) + (d * known + 0.5) * F.exp("spelled")

    fits = spelled.where("n > 0").agg(*(F.sum(F.col("n") * F.ln(weight(F.col("n") - 1, d))) for d in _DISCOUNTS)).first()
    d = _DISCOUNTS[max(range(len(fits)), key=lambda k: -math.inf if fits[k] is None else fits[k])]
    room = total + 0.5 * (kinds + 1)
    figures = spelled.select("key", (F.col("n") > 0).cast("double").alias("known"),
                             F.log10((F.col("n") + 0.5) / room).alias("base"),
                             (F.when(F.col("n") > 0, F.log10(weight(F.col("n"), d)))
                              .otherwise(math.log10(d * known + 0.5) + F.col("spelled") / math.log(10))
                              - math.log10(total + 1)).alias("score"))
    end = (float(ends > 0), math.log10((ends + 0.5) / room), math.log10((ends + 0.5) / (total + 1)))

    def score(docs: pa.Table, words: pa.Table) -> pa.Table:
        h, start, _, offsets = word_places(docs.column("text").combine_chunks())
        at = np.searchsorted(start, offsets)
        keys = words.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        place = order[np.searchsorted(keys[order], h)] if len(h) else np.zeros(0, np.int64)
        out = {"doc_id": docs.column("doc_id"), "n_tokens": np.diff(at) + 1}
        for name, last in zip(("known", "base", "score"), end, strict=True):
            value = words.column(name).to_numpy()[place]
            out[name] = np.array([value[a:b].sum() for a, b in zip(at[:-1], at[1:], strict=True)], float) + last
        return pa.table(out)

    needed = found.where("word IS NOT NULL").select("block", "key").join(figures, "key")
    return blocks.groupBy("block").cogroup(needed.groupBy("block")) \
        .applyInArrow(score, "doc_id long, n_tokens long, known double, base double, score double") \
        .select("doc_id", "n_tokens", F.round("known").cast("long").alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def score_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Score all documents; a fifth, marked ``held_out``, teaches the model nothing.

    The default vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out, path)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
