"""Words of many texts at once, as numpy arrays.

Python tasks read texts in batches; splitting and hashing words with array operations
costs a few dozen nanoseconds a character where a loop would cost microseconds a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

CHARS_AT_ONCE = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=None)
def char_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: is it a letter, is it a letter or digit, its lower case."""
    size = 0x110000
    letter = np.fromiter((chr(c).isalpha() for c in range(size)), bool, size)
    word = np.fromiter((chr(c).isalnum() for c in range(size)), bool, size)
    lower = np.arange(size, dtype=np.uint32)
    for c in np.flatnonzero(letter):
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return letter, word, lower


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def chain(*parts: np.ndarray) -> np.ndarray:
    """One hash of several aligned hashes; their order counts."""
    out = np.zeros_like(parts[0])
    for part in parts:
        out = mix(out * BASE + part + np.uint64(1))
    return out


@dataclass
class Words:
    """The words of a list of texts, one after the other."""

    raw: np.ndarray      # code points of all texts, each text followed by a 0
    text_start: np.ndarray  # where each text begins in raw; one more entry ends the last
    codes: np.ndarray    # lower-case code points of all words, without gaps
    first: np.ndarray    # where each word begins in codes
    length: np.ndarray   # code points of each word
    start: np.ndarray    # where each word begins in raw
    text: np.ndarray     # the text each word belongs to
    bounds: np.ndarray   # words before each text; one more entry counts them all

    def place(self) -> np.ndarray:
        """For each entry of codes, its place in its word."""
        return np.arange(len(self.codes)) - np.repeat(self.first, self.length)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` letters."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        place = self.place()
        powers = np.multiply.accumulate(np.full(int(self.length.max()), BASE))
        values = (self.codes.astype(np.uint64) + np.uint64(1)) * powers[place]
        if prefix is not None:
            values[place >= prefix] = 0
        return mix(np.add.reduceat(values, self.first))


def split_words(texts: list[str], digits: bool = True) -> Words:
    """Runs of letters (and digits, unless left out) of each text."""
    letter, word, lower = char_tables()
    joined = "\0".join(texts) + "\0"
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]).astype(np.int64)
    inside = (word if digits else letter)[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, length = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(text_start, start, "right") - 1
    bounds = np.searchsorted(start, text_start)
    first = np.cumsum(length) - length
    return Words(raw, text_start, lower[raw[inside]], first, length, start, text, bounds)


def text_groups(texts: list[str], limit: int = CHARS_AT_ONCE) -> Iterator[list[int]]:
    """Indexes of texts, the longest first, in groups of about ``limit`` code points.

    Texts of like length share a group; a text longer than the limit is alone.
    """
    group, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        if group and size + len(texts[i]) > limit:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(texts[i]) + 1
    if group:
        yield group
