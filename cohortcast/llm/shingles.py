"""Weighted word shingles of many texts at once, and consistent samples of them.

A text is the weighted set of its shingles (five words in a row), each with
weight tf x idf: how often the text has it, times the mean rarity of its words.
Everything works on arrays that hold a few hundred texts, one entry per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SHINGLE = 5
#: Word document frequencies are kept for so many hash buckets, whatever the corpus.
WORD_BUCKETS = 1 << 16
#: Texts are handled in groups of about so many bytes.
GROUP_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_KEY_BITS = 40  # of a shingle's hash within a group; the text's number stands above
_random = np.random.default_rng(20)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_PLACES = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse, at least ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 2**64))):
            table = np.full(max(n, GROUP_BYTES * 8), base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and where each text's words begin (one
    entry more than texts).  Case of A-Z does not count."""
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _IS_SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(joined))
    # A word's hash is a difference of prefix sums, shifted back to place 0.
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTES[joined] * power[:len(joined)], out=sums[1:])
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return hashes, np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))) + 1)


def word_buckets(texts: list[bytes]) -> np.ndarray:
    """For each bucket of words, how many of the texts have one of its words."""
    hashes, first = word_hashes(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    pairs = np.unique(text * np.uint64(WORD_BUCKETS) + hashes % np.uint64(WORD_BUCKETS))
    return np.bincount((pairs % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)


def rarity(documents: np.ndarray, total: int) -> np.ndarray:
    """Smoothed inverse document frequency: 1 for a word that every text has."""
    return (np.log((1 + total) / (1 + documents)) + 1).astype(np.float32)


@dataclass
class Shingles:
    """Distinct shingles of several texts, by text; text i has the entries
    ``first[i]`` to ``first[i + 1]``, in the order of their hashes."""

    hashes: np.ndarray
    times: np.ndarray
    idf: np.ndarray
    first: np.ndarray


def shingles(texts: list[bytes], idf: np.ndarray) -> Shingles:
    """The shingles of each text.  A text of one to four words is one shingle."""
    words, first = word_hashes(texts)
    sizes = np.diff(first)
    found, rare = np.zeros(len(words), np.uint64), np.zeros(len(words), np.float32)
    weights = idf[words % np.uint64(WORD_BUCKETS)]
    for k in range(SHINGLE):
        n = max(0, len(words) - k)
        found[:n] += words[k:] * _PLACES[k]
        rare[:n] += weights[k:]
    rare /= SHINGLE
    text = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(len(words)) + SHINGLE <= first[1:][text]
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        a, b = first[i], first[i + 1]
        found[a] = (words[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64)
        rare[a] = weights[a:b].mean()
        whole[a] = True
    text, found, rare = text[whole], _mixed(found[whole]) >> np.uint64(64 - _KEY_BITS), rare[whole]
    keys = (text.astype(np.uint64) << np.uint64(_KEY_BITS)) | found
    keys, at, times = np.unique(keys, return_index=True, return_counts=True)
    bounds = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_KEY_BITS)
    return Shingles(keys & np.uint64(2**_KEY_BITS - 1), times.astype(np.float32), rare[at],
                    np.searchsorted(keys, bounds))


class ConsistentSampler:
    """Improved consistent weighted sampling.

    ``samples`` draws ``n`` samples from each weighted set.  Two sets draw the
    same sample with a probability equal to their weighted Jaccard similarity.
    The gamma and uniform variates of a shingle are read from tables of
    quantiles by bits of its hash.
    """

    def __init__(self, n: int):
        x = np.linspace(0, 40, 1 << 20)
        gamma = [np.interp((np.arange(size) + 0.5) / size, 1 - (1 + x) * np.exp(-x), x)
                 .astype(np.float32) for size in (1 << 12, 1 << 16)]
        self.r, self.inverse_r, self.log_c = gamma[0], 1 / gamma[0], np.log(gamma[1])
        self.factors = np.random.default_rng(7).integers(1, 2**63, n, np.uint64) | np.uint64(1)

    def samples(self, sets: Shingles) -> np.ndarray:
        """One row per non-empty set, one 32-bit sample per column."""
        starts = np.unique(sets.first[:-1][np.diff(sets.first) > 0])
        out = np.empty((len(starts), len(self.factors)), np.uint32)
        log_weight = np.log(sets.times * sets.idf)
        spread = _mixed(sets.hashes)
        for k, factor in enumerate(self.factors if len(starts) else ()):
            z = spread * factor
            z ^= z >> np.uint64(32)
            bits = z.view(np.uint32)
            low, high = bits[::2], bits[1::2]
            at = high >> np.uint32(20)
            r, beta = self.r[at], low.astype(np.float32) * np.float32(2.0**-32)
            step = log_weight * self.inverse_r[at]
            step += beta
            np.floor(step, out=step)
            # Kept above 0, where the bits of a float sort as the float does.
            rank = self.log_c[high & np.uint32(0xFFFF)] - r * (step - beta + np.float32(1))
            rank += np.float32(256)
            # The lowest rank and, below it, the sample's name in one minimum.
            packed = rank.view(np.uint32).astype(np.uint64)
            packed <<= np.uint64(32)
            packed |= low ^ step.astype(np.int32).view(np.uint32) * np.uint32(0x85EBCA6B)
            out[:, k] = np.minimum.reduceat(packed, starts).astype(np.uint32)
        return out


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for every ``rows`` neighbouring samples."""
    keys = np.zeros((len(samples), samples.shape[1] // rows), np.uint64)
    for k in range(rows):
        keys = _mixed((keys + samples[:, k::rows][:, :keys.shape[1]]) * _BASE)
    return _mixed(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)


def weighted_jaccard(sets: Shingles) -> np.ndarray:
    """The similarity of each even-numbered text and the one after it."""
    n = len(sets.first) // 2
    text = np.repeat(np.arange(len(sets.first) - 1), np.diff(sets.first))
    weight = np.bincount(text, sets.times * sets.idf, 2 * n)
    order = np.argsort(((text // 2).astype(np.uint64) << np.uint64(_KEY_BITS)) | sets.hashes,
                       kind="stable")
    key, pair = sets.hashes[order], text[order] // 2
    both = np.flatnonzero((key[1:] == key[:-1]) & (pair[1:] == pair[:-1]))
    a, b = order[both], order[both + 1]
    common = np.bincount(text[a] // 2, np.minimum(sets.times[a], sets.times[b]) * sets.idf[a], n)
    union = weight[::2] + weight[1::2] - common
    return np.divide(common, union, out=np.zeros(n), where=union > 0)


def linked(texts: list[bytes], classes: np.ndarray, of: np.ndarray, idf: np.ndarray,
           similarity: float) -> np.ndarray:
    """The classes of ``texts`` after those of similar texts are joined under
    the lowest; the texts numbered ``of`` are compared with all."""
    parts, classes = [shingles(texts[group], idf) for group in groups(texts)], classes.copy()
    sizes = np.concatenate([np.diff(p.first) for p in parts])
    sets = Shingles(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("hashes", "times", "idf")),
                    np.concatenate(([0], np.cumsum(sizes))))
    names, at = np.unique(sets.hashes, return_inverse=True)
    filled = np.flatnonzero(np.diff(sets.first))
    starts, idf_of = sets.first[filled], sets.idf.astype(np.float64)
    weight = np.add.reduceat(sets.times * idf_of, starts) if len(filled) else np.empty(0)
    times = np.zeros(len(names), np.float32)
    for i in np.searchsorted(filled, np.intersect1d(of, filled)):
        if (classes == classes[0]).all():
            break
        mine = slice(sets.first[filled[i]], sets.first[filled[i] + 1])
        times[at[mine]] = sets.times[mine]
        common = np.add.reduceat(np.minimum(sets.times, times[at]) * idf_of, starts)
        times[at[mine]] = 0
        alike = filled[common >= similarity * (weight + weight[i] - common)]
        joined = np.unique(classes[alike])
        if len(joined) > 1:
            classes[np.isin(classes, joined)] = joined[0]
    return classes


def groups(texts: list[bytes | None], of: int = 1) -> Iterator[slice]:
    """Slices of ``texts`` of about ``GROUP_BYTES``, whole multiples of ``of``."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= GROUP_BYTES and (i + 1) % of == 0:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
