"""Document fingerprints from improbable byte windows.

A text's bytes are read through a short window at every place.  Windows are
ranked by how far their entropy lies from that of ordinary prose.  Every window
selects the rarest among itself and the ``BEFORE`` windows before it, and all
selected windows are the text's features.  So two texts share a feature wherever
they have ``BEFORE`` + 1 windows in a row in common, and also if they only begin
with the same window.  Features go into a chain of Bloom filters, a new one after
every ``FEATURES_PER_FILTER``, and two texts are compared by the overlap of their
filters' bits beyond what chance gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 32
TYPICAL_ENTROPY = 3.8  # bits per byte in a window of prose
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
BEFORE = 31  # one less than a power of two

# Entropy is kept in whole units of 1/1024 bit a window, so equal windows rank equally.
_UNIT = 1024
_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.round(_UNIT * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int64)
_TYPICAL = round(_UNIT * WINDOW * (np.log2(WINDOW) - TYPICAL_ENTROPY))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "<u8")


def _rarity(data: np.ndarray) -> np.ndarray:
    """Distance of every window's entropy from that of prose.

    A window's entropy follows from its byte counts.  From one window to the next
    only the counts of the byte that leaves and of the one that enters change.
    """
    later, earlier = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for by in range(1, WINDOW):
        same = data[by:] == data[:-by]
        later[:-by] += same
        earlier[by:] += same
    leaving, entering = later[:-WINDOW], earlier[WINDOW:]
    change = _WEIGHT[:-1][leaving] - _WEIGHT[1:][leaving] + _WEIGHT[1:][entering] - _WEIGHT[:-1][entering]
    first = _WEIGHT[np.bincount(data[:WINDOW])].sum()
    return np.abs(np.concatenate([[first], change]).cumsum() - _TYPICAL)


def _selected(ranks: np.ndarray) -> np.ndarray:
    """Places of the windows that are the rarest, the last of equal ones, among
    some window and the ``BEFORE`` ones before it."""
    places = np.arange(len(ranks))
    best, reach = ranks * len(ranks) + places, 1
    while reach <= BEFORE:
        best[reach:] = np.maximum(best[reach:], best[:-reach])
        reach *= 2
    return np.unique(best % len(ranks))


def features(data: bytes) -> np.ndarray:
    """64-bit hashes of the text's improbable windows, in order, each once."""
    if not data:
        return np.empty(0, "<u8")
    text = np.frombuffer(data.ljust(WINDOW, b"\0"), np.uint8)
    every = np.lib.stride_tricks.sliding_window_view(text, WINDOW)
    rare = _selected(_rarity(text))
    hashes = (np.ascontiguousarray(every[rare]).view("<u8") * _FACTORS).sum(axis=1, dtype="<u8")
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTORS[0]
    _, first = np.unique(hashes, return_index=True)
    return hashes[np.sort(first)]


def digest(text: str | None) -> str:
    """The chain of filters in hexadecimal; empty for an empty or null text."""
    hashes = features((text or "").encode())
    if not len(hashes):
        return ""
    n_filters = -(-len(hashes) // FEATURES_PER_FILTER)
    bits = np.zeros(n_filters * FILTER_BITS, np.uint8)
    base = np.arange(len(hashes)) // FEATURES_PER_FILTER * FILTER_BITS
    for k in range(BITS_PER_FEATURE):
        bits[base + (hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes().hex()


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the filters of ``a`` of their best match in ``b``, by their bits."""
    ones_a, ones_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for one, n in zip(a, ones_a):
        common = np.bitwise_count(b & one).sum(axis=1, dtype=np.int64)
        chance = n * ones_b / FILTER_BITS
        total += n * max(0.0, float(((common - chance) / (np.minimum(n, ones_b) - chance)).max()))
    return min(1.0, total / float(ones_a.sum()))


def similarity(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1, the same in either order.

    The shorter chain is looked up in the longer one.  Equal fingerprints have
    likeness 1, an empty one has 0 with any other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = (
        np.frombuffer(bytes.fromhex(x), "<u8").reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=len)
    )
    if len(short) < len(long):
        return _overlap(short, long)
    return (_overlap(short, long) + _overlap(long, short)) / 2


def fingerprints(texts: Column) -> Column:
    """Fingerprints of an array of texts; equal texts have equal ones, in any run.

    A text that also stands in the row before is not computed again.
    """

    @F.pandas_udf("array<string>")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = lru_cache(maxsize=4)(digest)
        for rows in batches:
            yield pd.Series([[known(x) for x in row] for row in rows], dtype=object)

    return digests(texts)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; a null one counts as empty."""
    return fingerprints(F.array(text))[0]


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def compared(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([similarity(x or "", y or "") for x, y in zip(first, second)], dtype="float64")

    return compared(a, b)
