"""Words of a text and hashes of runs of words, vectorized with numpy.

Texts are UTF-8 bytes here: every separator is an ASCII character, so bytes
split at the same places as characters do, in a fraction of the time.
"""

from __future__ import annotations

import numpy as np
import xxhash

_WORD_BYTES = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
#: Lower-cases A-Z and turns every ASCII character that belongs to no word into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c in _WORD_BYTES else 32 for c in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def folded_words(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; null has none."""
    return text.translate(FOLD).split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, unchanged; null has none."""
    return text.split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of `width` tokens (uint64, modulo 2**64).

    Prefix sums of token * base**i give each window by one subtraction; the
    inverse power moves it to a common position, so equal runs are equal
    wherever they stand.
    """
    n = len(tokens) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(tokens), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * powers)])
    return mixed((sums[width:] - sums[:-width]) * np.cumprod(np.full(n, _BASE_INVERSE)))


def row_hashes(runs: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each row of a matrix of tokens, equal to `window_hashes` of the same run."""
    return mixed((runs * np.cumprod(np.array([1, *[_BASE] * (runs.shape[1] - 1)], np.uint64))).sum(axis=1, dtype=np.uint64))
