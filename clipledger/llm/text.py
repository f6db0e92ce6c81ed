"""Words, windows and character n-grams of single texts, for the operators that hash them inside tasks.

A word is a run of characters other than the space and U+0009 to U+000D. That is where ``bytes.split`` cuts UTF-8.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd, hence invertible modulo 2**64: the bases of two unrelated polynomial hashes.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95

# Long texts yield their n-grams in stretches of this many characters, which bounds the memory that one text takes.
STRETCH = 2**16

# Turns every ASCII character other than a letter or digit into a space.
SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(symbols: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """The Rabin-Karp hash ``sum(symbol[i] * base**i) mod 2**64`` of every ``width`` consecutive symbols.

    Each is the difference of two prefix sums, shifted back to the window's start, so the cost is that of a rolling
    hash and does not depend on ``width``.
    """
    count = len(symbols) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(base, len(symbols)), out=sums[1:])
    return (sums[width:] - sums[:count]) * _powers(pow(base, -1, 2**64), count)


def merge_windows_into_spans(starts: np.ndarray, width: int) -> np.ndarray:
    """Merge the windows at ascending ``starts`` into maximal intervals: rows of start and exclusive end."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    gaps = np.flatnonzero(np.diff(starts) > width)
    return np.column_stack(
        (starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + width)
    )


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values of an array, ascending."""
    ordered = np.sort(hashes)
    return ordered[find_run_starts(ordered)]


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    opens = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=opens[1:])
    return np.flatnonzero(opens)


def plain_text(text: bytes) -> str:
    """A text in lower case and without ASCII punctuation, with one space around every word."""
    return f" {b' '.join(text.translate(SEPARATORS).split()).decode(errors='replace').lower()} "


def ngram_hashes(text: str, orders: range) -> Iterator[np.ndarray]:
    """64-bit hashes of all character n-grams of the given lengths, one array per stretch of the text.

    The high bits of a hash are well mixed, so they can serve as a bucket number.
    """
    for offset in range(0, len(text), STRETCH):
        stretch = text[offset : offset + STRETCH + orders[-1] - 1]
        characters = np.frombuffer(stretch.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes = np.full(len(characters) + 1, OTHER_BASE, np.uint64)
        found = []
        for order in range(1, orders[-1] + 1):
            hashes = (hashes[:-1] ^ characters[order - 1 :]) * np.uint64(BASE)
            if order in orders:
                found.append(hashes[:STRETCH])
        yield np.concatenate(found)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
