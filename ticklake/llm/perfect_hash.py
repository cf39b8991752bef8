"""Minimal perfect hashes: a set of strings numbered without gaps, at a few bits a string."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Levels tried before the strings left over are searched one by one; each level places over half of those that reach it.
LEVELS = 24


def hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Numbers ``len(terms)`` distinct strings from 0, and recognises all others.

    Each level is a row of bits, twice as long as the strings that reach it.
    A bit is set where exactly one of them falls; the others go on to the
    next level.  A string's number is the count of set bits before its own.
    ``terms`` holds the strings in this order, so that a lookup can tell a
    stranger that falls on a set bit.
    """

    starts: list[int]
    bits: np.ndarray
    counted: np.ndarray
    terms: pa.Array

    @staticmethod
    def build(terms: list[bytes]) -> PerfectHash:
        keys, order = hashes(terms), np.arange(len(terms))
        starts, rows, numbered = [0], [], []
        while len(order) and len(rows) < LEVELS:
            size = -(-2 * len(order) // 8) * 8
            places = _places(keys[order], len(rows), size)
            alone = np.bincount(places, minlength=size) == 1
            placed = alone[places]
            numbered.append(order[placed][np.argsort(places[placed])])
            rows.append(np.packbits(alone, bitorder="little"))
            starts.append(starts[-1] + size)
            order = order[~placed]
        bits = np.concatenate([*rows, np.zeros(1, np.uint8)])
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits[:-1]), dtype=np.int64)]).astype(np.int32)
        in_order = np.concatenate([*numbered, order]).astype(np.int64)
        return PerfectHash(starts, bits, before, pa.array(terms, pa.binary()).take(pa.array(in_order)))

    def numbers(self, terms: list[bytes]) -> np.ndarray:
        """The number of each string, -1 for those that don't belong to the set."""
        keys, found = hashes(terms), np.full(len(terms), -1, np.int64)
        open_ = np.arange(len(terms))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            places = start + _places(keys[open_], level, end - start)
            byte, bit = self.bits[places >> 3], (places & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            found[open_[hit]] = (self.counted[places >> 3] + np.bitwise_count(byte & ((1 << bit.astype(np.int64)) - 1).astype(np.uint8)))[hit]
            open_ = open_[~hit]
        if self.counted[-1] < len(self.terms):
            rest = {t: self.counted[-1] + i for i, t in enumerate(self.terms[int(self.counted[-1]) :].to_pylist())}
            found[open_] = [rest.get(terms[i], -1) for i in open_]
        known = np.flatnonzero(found >= 0)
        same = pc.equal(self.terms.take(pa.array(found[known])), pa.array([terms[i] for i in known], pa.binary()))
        found[known[~np.asarray(same, dtype=bool)]] = -1
        return found
