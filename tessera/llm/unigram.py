"""An existing subword vocabulary read as a unigram model: pieces with log-probabilities.

Pieces are bytes, a word's first one begins with a space, and every single byte is a
piece, so each word can be segmented.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import sentencepiece

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def load_pieces(model_file: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model with their natural-log probabilities.

    A unigram model states them. A merge-based one states ranks; by Zipf's law the piece
    of rank r gets a probability in proportion to 1 / r. Missing single bytes rank last.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        piece = model.id_to_piece(i)
        raw = bytes([int(piece[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", piece) else \
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        if b" " not in raw[1:]:
            scores[raw] = max(scores.get(raw, -np.inf), model.get_score(i))
    low = min(scores.values())
    for b in range(256):
        scores.setdefault(bytes([b]), low - 1)
    order = sorted(scores, key=lambda p: (-scores[p], p))
    if low < -1000:
        scores = {p: -np.log(r) for r, p in enumerate(order, 1)}
    total = np.logaddexp.reduce(list(scores.values()))
    return {p: float(scores[p] - total) for p in order}


@dataclass(frozen=True)
class Lattice:
    """All segmentations of many words at once; words of equal length share each numpy step."""

    keys: np.ndarray  # sorted hashes of the pieces
    order: np.ndarray  # piece number of each key
    longest: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> Lattice:
        hashes = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], order, max(map(len, pieces)))

    def _edges(self, letters: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """(from, to) -> the piece that spans it in each word, -1 for none."""
        n, size = letters.shape
        found = {}
        h = np.zeros((n, size), np.uint64)
        for k in range(1, min(self.longest, size) + 1):
            h = (h[:, :size - k + 1] + letters[:, k - 1:].astype(np.uint64) + _U(1)) * _STEP
            h ^= h >> _U(29)
            at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
            piece = np.where(self.keys[at] == h, self.order[at], -1)
            for i in np.flatnonzero((piece >= 0).any(0)):
                found[int(i), int(i) + k] = piece[:, i]
        return found

    def log_probabilities(self, words: list[bytes], scores: np.ndarray,
                          expected: np.ndarray | None = None) -> np.ndarray:
        """The log-probability of each word, summed over its segmentations by the forward
        recursion in log space. With ``expected``, how often each piece is used in
        expectation is added to it (by the backward recursion)."""
        out = np.zeros(len(words))
        lengths = np.array([len(w) for w in words], np.int64)
        padded = np.append(scores, -np.inf)
        for size in np.unique(lengths):
            every = np.flatnonzero(lengths == size)
            if not size:
                continue
            step = max(1, (1 << 20) // int(size))  # bounds the temporary arrays
            for rows in (every[i:i + step] for i in range(0, len(every), step)):
                letters = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(len(rows), size)
                edges = self._edges(letters)
                forward = np.full((size + 1, len(rows)), -np.inf)
                forward[0] = 0
                for (i, j), piece in sorted(edges.items(), key=lambda e: e[0][1]):
                    forward[j] = np.logaddexp(forward[j], forward[i] + padded[piece])
                out[rows] = forward[size]
                if expected is None:
                    continue
                back = np.full((size + 1, len(rows)), -np.inf)
                back[size] = 0
                for (i, j), piece in sorted(edges.items(), key=lambda e: -e[0][0]):
                    through = padded[piece] + back[j]
                    back[i] = np.logaddexp(back[i], through)
                    use = np.exp(forward[i] + through - forward[size])
                    expected += np.bincount(piece + 1, use, len(expected) + 1)[1:]
        return out


def _hash(piece: bytes) -> int:
    h = np.zeros(1, np.uint64)
    for b in piece:
        h = (h + _U(b) + _U(1)) * _STEP
        h ^= h >> _U(29)
    return int(h[0])
