"""64-bit hashes of words and word sequences, computed for a whole text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEP = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes of words in text whose A-Z are lower case: letters and digits only, or all but white space.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
NO_SPACE = np.ones(256, dtype=bool)
NO_SPACE[[*range(9, 14), 32]] = False


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the start of each word in UTF-8 bytes, A-Z taken as lower case; words are read eight bytes at a time."""
    data = LOWER[data]
    edges = np.flatnonzero(np.diff(word_bytes[data], prepend=False, append=False))
    starts = at = edges[::2]
    left = edges[1::2] - starts
    found = mixed(left.astype(np.uint64) + STEP)
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    rows = np.arange(len(at))
    while len(rows):
        unused = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
        value = eight[at].view(np.uint64).ravel() & (np.uint64(0xFFFFFFFFFFFFFFFF) >> unused)
        found[rows] = mixed(found[rows] * STEP ^ value)
        more = left > 8
        at, left, rows = at[more] + 8, left[more] - 8, rows[more]
    return found, starts


def hashed_texts(column: pa.Array, word_bytes: np.ndarray, group_bytes: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes of whole texts, some texts at a time.

    Each group is the words of its texts in a row, and the bounds of each text in it. Short texts share one pass over their bytes.
    """
    group, size = [], 0
    for text in column:
        group.append(text.as_py().encode())
        size += len(group[-1])
        if size >= group_bytes:
            yield _group_hashes(group, word_bytes)
            group, size = [], 0
    if group:
        yield _group_hashes(group, word_bytes)


def _group_hashes(group: list[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, starts = word_hashes(np.frombuffer(b" ".join(group), dtype=np.uint8), word_bytes)
    ends = np.cumsum([len(text) + 1 for text in group])
    return words, np.concatenate([[0], np.searchsorted(starts, ends)])


def gram_hashes(words: np.ndarray, size: int, places: np.ndarray | None = None) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, or of those that start at ``places``."""
    count = max(0, len(words) - size + 1) if places is None else len(places)
    found = np.full(count, size, dtype=np.uint64)
    for place in range(size):
        found *= STEP
        found += words[place : place + count] if places is None else words[places + place]
    return mixed(found)


def chosen_bits(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a bitmap of 64-bit words."""
    word = (hashes >> np.uint64(6)) & np.uint64(len(bitmap) - 1)
    return (bitmap[word.astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1
