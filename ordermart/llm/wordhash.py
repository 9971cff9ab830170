"""Words and word shingles of whole texts as 64-bit hashes, computed on byte arrays.

A word is a maximal run of characters other than space and the control characters
tab to carriage return.  A-Z are lowered first.  Texts are hashed in slices of a few
megabytes, so memory follows the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 1_000_000

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = _BYTE_VALUE[_LOWER]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        base = _BASE if kind == "up" else _BASE_INVERSE
        factors = np.full(max(size, SLICE_BYTES + 1024), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if size <= 2 * SLICE_BYTES:
            _powers[kind] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    v = values ^ (values >> _U(30))
    v *= _U(0xBF58476D1CE4E5B9)
    v ^= v >> _U(27)
    v *= _U(0x94D049BB133111EB)
    v ^= v >> _U(31)
    return v


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) for runs of texts of about SLICE_BYTES."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and size + len(raw) > SLICE_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def hash_words(raws: Sequence[bytes], prefixes: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets at which each text's words begin.

    With ``prefixes``, the hashes are rows of one for the word and one for each of its
    beginnings of so many bytes (the whole word where it is shorter)."""
    joined = np.frombuffer(b" " + b" ".join(raws) + b" ", dtype=np.uint8)
    space = _IS_SPACE[joined]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = change[0::2], change[1::2]
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[joined] * _power_table("up", len(joined))[: len(joined)], out=sums[1:])
    if prefixes:
        ends = np.stack([ends, *[np.minimum(starts + p, ends) for p in prefixes]], axis=1)
        starts = starts[:, None]
    words = (sums[ends] - sums[starts]) * _power_table("down", len(joined))[starts]
    begins = 1 + np.concatenate(([0], np.cumsum([len(r) + 1 for r in raws])))
    return mix(words + (ends - starts).astype(np.uint64)), np.searchsorted(starts.ravel(), begins)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive words."""
    count = max(len(words) - width + 1, 0)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : count + k]
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, sorted, of the windows of ``size`` words; fewer words make one window."""
    return np.unique(windows(words, min(len(words), size))) if len(words) else words
