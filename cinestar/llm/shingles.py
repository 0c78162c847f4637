"""Sets of word shingles of whole texts, hashed to 64 bits with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Words are separated by a space or one of the characters 9 to 13.
SEPARATES = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Numbers in the first level of a sketch; each further level has four times as many.
SKETCH_WORDS = 8
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of all words in a byte string at once."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def words(self, data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of the runs of ``data`` between ``gap`` bytes; the last must be one."""
        if len(data) > len(self.powers):
            one = np.ones(1, np.uint64)
            self.powers = np.cumprod(np.r_[one, np.full(len(data), BASE, np.uint64)])
            self.inverses = np.cumprod(np.r_[one, np.full(len(data), INVERSE, np.uint64)])
        edge = np.flatnonzero(np.diff(np.r_[True, gap]))  # starts and ends by turns
        starts, stops = edge[::2], edge[1::2]
        summed = BYTE_VALUES[data]
        summed *= self.powers[: len(data)]
        summed[gap] = 0
        np.cumsum(summed, out=summed)
        before = np.where(starts > 0, summed[starts - 1], np.uint64(0))
        return starts, stops, mix((summed[stops - 1] - before) * self.inverses[starts] + (stops - starts).astype(np.uint64))


class Shingler:
    """Distinct ``width``-word shingles per text; a shorter text is one shingle, one without words none."""

    def __init__(self, width: int):
        self.width = width
        self.hasher = WordHasher()
        self.factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text its shingles as sorted distinct unsigned numbers."""
        raw = texts.fill_null("").cast(pa.binary()).to_pylist()
        ends = np.cumsum([len(r) + 1 for r in raw])
        data = np.frombuffer((b" ".join(raw) + b" ").translate(LOWER), np.uint8)
        starts, _, words = self.hasher.words(data, SEPARATES[data])
        text = np.searchsorted(ends, starts, "right")
        n_words = np.bincount(text, minlength=len(raw))
        first = np.cumsum(n_words) - n_words
        w = self.width
        made = np.zeros(max(0, len(words) - w + 1), np.uint64)
        for k in range(w):
            made += words[k : k + len(made)] * self.factors[k]
        made = mix(made)
        found = []
        for a, n in zip(first.tolist(), n_words.tolist()):
            if n >= w:
                found.append(np.unique(made[a : a + n - w + 1]))
            else:
                short = (words[a : a + n] * self.factors[:n]).sum(dtype=np.uint64, keepdims=True)
                found.append(mix(short + np.uint64(n)) if n else made[:0])
        return found


def sketch(members: np.ndarray) -> np.ndarray:
    """Bits that tell, for each, whether an odd number of members falls on it, as 64-bit numbers.

    Sketches of two sets differ in no more bits than the sets have members of their own. A sketch has up
    to three levels of 8, 32 and 128 numbers, one after the other; larger sets have more levels, as few
    bits cannot tell them apart.
    """
    spots, levels, words = members * np.uint64(INVERSE), [], SKETCH_WORDS
    while True:
        bits = 64 * words
        odd = np.bincount((spots >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=bits) & 1
        levels.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        if 5 * bits >= 2 * len(members) or len(levels) == 3:
            return np.concatenate(levels)
        words *= 4


def signature(members: np.ndarray) -> int:
    """One signed 64-bit number for a set; equal sets have equal numbers."""
    return int(mix(members ^ np.uint64(BASE)).sum(dtype=np.uint64).astype(np.int64))
