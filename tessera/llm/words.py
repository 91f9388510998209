"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

Texts are read as UTF-8 bytes in their Arrow buffer, so a batch is split and
hashed by a few numpy passes instead of a Python string per word. Separators are
ASCII bytes, which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_WINDOW = 1 << 17  # bytes hashed at a time; bounds temporary arrays, not texts

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A-Z become a-z; every ASCII byte that is neither letter nor digit becomes a space.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 5)
_rng = np.random.default_rng(20240229)
_EXACT_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BYTE_CODE = _EXACT_CODE[_LOWER]
_PLACE_CODE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * _U(2) + _U(1)


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_BASE), _WINDOW + 1)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), _WINDOW + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow string column; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = isinstance(texts, pa.LargeStringArray)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32,
                            len(texts) + 1, texts.offset * (8 if wide else 4)).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased unless told otherwise, split at ASCII white
    space) and where each text's words start; the last entry is the total."""
    hashes, starts, _, offsets = word_places(texts, fold_case)
    return hashes, np.searchsorted(starts, offsets)


def word_places(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and ends of all words in :func:`text_buffer`, and its offsets."""
    data, offsets = text_buffer(texts)
    hashes, starts, ends = [], [], []
    lo, n = 0, len(data)
    while lo < n:
        hi = min(lo + _WINDOW, n)
        if hi < n:  # end at a separator or at a text's end, so no word is cut
            gaps = np.flatnonzero(_SPACES[data[lo:hi]])
            edge = offsets[np.searchsorted(offsets, hi, "right") - 1]
            cut = max(lo + gaps[-1] + 1 if len(gaps) else lo, edge)
            hi = cut if cut > lo else _next_cut(data, offsets, hi)
        cuts = offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, hi)]
        h, s, e = _window_hashes(data[lo:hi], cuts - lo, _BYTE_CODE if fold_case else _EXACT_CODE)
        hashes.append(h)
        starts.append(s + lo)
        ends.append(e + lo)
        lo = hi
    none = np.zeros(0, np.int64)
    return (np.concatenate([none.astype(np.uint64), *hashes]), np.concatenate([none, *starts]),
            np.concatenate([none, *ends]), offsets)


def _next_cut(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The end of a word longer than a window."""
    end = int(offsets[np.searchsorted(offsets, at)])
    gaps = np.flatnonzero(_SPACES[data[at:end]])
    return at + int(gaps[0]) if len(gaps) else end


def _window_hashes(data: np.ndarray, cuts: np.ndarray,
                   code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~_SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (
        _powers(int(_BASE), len(data)), _powers(pow(int(_BASE), -1, 1 << 64), len(data)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * up[:len(data)], out=total[1:])
    return mix((total[end + 1] - total[start]) * down[start]), start, end + 1


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, given the words' hashes."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(runs) else 0):
        runs += words[k:k + len(runs)] * (_PLACE_CODE[k % 64] + _U(k // 64 * 2))
    return mix(runs)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text: its distinct shingles of ``size`` words as sorted hashes.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words (or a null) has none.
    """
    h, at = word_hashes(texts)
    if len(h) >= size:
        runs = np.zeros(len(h) - size + 1, np.uint64)
        for k in range(size):
            runs += h[k:len(h) - size + 1 + k] * _PLACE_CODE[k]
        runs = mix(runs)
    else:
        runs = np.zeros(0, np.uint64)
    out = []
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if hi - lo >= size:
            out.append(np.unique(runs[lo:hi - size + 1]))
        elif hi > lo:
            out.append(mix(np.sum(h[lo:hi] * _PLACE_CODE[8:8 + hi - lo], keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
