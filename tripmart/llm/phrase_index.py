"""A compressed full-text index (FM-index) of word sequences, searched from the last word to the first.

The text is a list of pieces, each a run of word numbers from 1 that ends with 0. All suffixes of all pieces are put
in order; the index keeps only the word before each suffix, in a wavelet tree, and the positions of a few
suffixes. Every step works on whole numpy arrays, so thousands of phrases are looked up at once.
"""

from __future__ import annotations

import numpy as np

#: One suffix in this many has its position stored; the others are found by steps back to such a one.
SAMPLE_EVERY = 8


class BitVector:
    """Bits that can be counted up to any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, dtype=bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view(np.uint64)
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)))

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many bits are set before each place."""
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[places >> 6] + np.bitwise_count(self._words[places >> 6] & below)

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """A sequence of numbers in which each one can be counted up to any place."""

    def __init__(self, numbers: np.ndarray, largest: int):
        self._levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (numbers >> shift & 1).astype(bool)
            self._levels.append((shift, BitVector(bits), len(bits) - int(bits.sum())))
            numbers = np.concatenate((numbers[~bits], numbers[bits]))
        every = np.arange(largest + 1)
        self._starts = self._descend(every, np.zeros_like(every))

    def _descend(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self._levels:
            ones = bits.rank(places)
            places = np.where(numbers >> shift & 1, zeros + ones, places - ones)
        return places

    def rank(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each number occurs before its place."""
        return self._descend(numbers, places) - self._starts[numbers]

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number at each place, and how often it occurs before."""
        numbers = np.zeros_like(places)
        for _, bits, zeros in self._levels:
            one, ones = bits.at(places), bits.rank(places)
            places = np.where(one, zeros + ones, places - ones)
            numbers = numbers << 1 | one
        return numbers, places - self._starts[numbers]


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions of ``text`` in the order of what follows them up to their piece's end; equal ones keep theirs."""
    size, places = len(text), np.arange(len(text))
    width = max(1, int(text.max()).bit_length())
    known = 60 // width
    keys = np.zeros(size, np.int64)
    for step in range(known):
        after = np.minimum(places + step, size - 1)
        keys = keys << width | np.where(places + step < ends, text[after], 0)
    ranks = np.unique(keys, return_inverse=True)[1]
    longest = int((ends - places).max()) + 1
    while known < longest:  # ranks by 2n words come from ranks by n
        after = np.minimum(places + known, size - 1)
        keys = ranks * (size + 1) + np.where(places + known <= ends, ranks[after] + 1, 0)
        ranks = np.unique(keys, return_inverse=True)[1]
        known *= 2
    return np.argsort(ranks, kind="stable")


class PhraseIndex:
    """An index of pieces; ``lengths`` counts each piece's words without the 0 at its end."""

    def __init__(self, text: np.ndarray, lengths: np.ndarray):
        begins = np.cumsum(lengths + 1) - lengths - 1
        order = suffix_order(text, np.repeat(begins + lengths, lengths + 1))
        largest = int(text.max())
        self._size = len(text)
        self._first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self._before = WaveletTree(text[order - 1], largest)
        # A piece's first word is always sampled, since no step leads back over it.
        sampled = (order - np.repeat(begins, lengths + 1)[order]) % SAMPLE_EVERY == 0
        self._sampled, self._positions = BitVector(sampled), order[sampled]
        self._largest = largest

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase.

        A row of ``phrases`` holds one phrase's words from the last to the first, then zeros.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self._size)
        for words in phrases.T:
            high[words > self._largest] = 0
            going = np.flatnonzero((words > 0) & (low < high))
            word = words[going]
            low[going] = self._first[word] + self._before.rank(word, low[going])
            high[going] = self._first[word] + self._before.rank(word, high[going])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the text each suffix begins."""
        found, left, steps = np.zeros(len(suffixes), np.int64), np.arange(len(suffixes)), 0
        while len(left):
            known = self._sampled.at(suffixes)
            found[left[known]] = self._positions[self._sampled.rank(suffixes[known])] + steps
            left, (words, before) = left[~known], self._before.read(suffixes[~known])
            suffixes = self._first[words] + before
            steps += 1
        return found
