"""Array helpers for tasks: hashing, and flat arrays that hold one run of values per text."""

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each run starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """For each value, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``sizes`` numbers from each of ``starts``, one after the other."""
    edges = run_offsets(sizes)
    return np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of whole numbers or flags; 0 for an empty run."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[run_offsets(sizes)])


def find_equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal keys."""
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(keys))


def unique_per_run(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each run as its sorted distinct values, and the new sizes."""
    values, edges = values.copy(), run_offsets(sizes)
    for start, end in pairwise(edges.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    is_new[edges[:-1][sizes > 0]] = True
    return values[is_new], run_sums(is_new, sizes)


def search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and the places of those that are."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[places] == wanted
    return found, places[found]
