"""Word and shingle hashes of many texts at once, computed on their bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes hashed together; one longer text is hashed alone.
CHUNK_BYTES = 1 << 21
# ASCII letters are lower-cased; blank, tab, line feed, vertical tab, form feed and carriage
# return separate words.
PLAIN_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
FACTOR = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(texts: Iterable[bytes | None], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Group texts so that each group holds about ``size`` bytes; NULL becomes empty."""
    group, held = [], 0
    for text in texts:
        text = text or b""
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin (one more at the end)."""
    data = np.frombuffer((b" ".join(texts) + b" ").translate(PLAIN_BYTES), dtype=np.uint8)
    inside = np.concatenate([[False], data != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # The hash of a word is a difference of running sums, moved back to power 0 by the inverse.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(FACTOR, len(data)), out=sums[1:])
    back = _powers(pow(FACTOR, -1, 1 << 64), len(data))
    hashes = mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    text_starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes], length: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, first = word_hashes(texts)
    factors = _powers(FACTOR | 1, length + 1)[1:]
    rolled = np.zeros(max(len(hashes) - length + 1, 0), dtype=np.uint64)
    for i in range(length):
        rolled += hashes[i:i + len(rolled)] * factors[i]
    rolled = mix(rolled)
    out = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= length:
            out.append(np.unique(rolled[start:end - length + 1]))
        elif end > start:
            own = (hashes[start:end] * factors[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            out.append(mix(np.array([own], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
