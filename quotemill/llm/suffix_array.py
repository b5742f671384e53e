"""Blockwise suffix sorting, one bucket at a time (Kärkkäinen, 2007).

A difference cover samples positions so that any two suffixes reach a sampled position at the same
offset, which is less than `COVER_PERIOD`. Once the sample is ranked, no comparison needs more than
`COVER_PERIOD` bytes, regardless of the length of the suffixes' common prefix.
"""

from collections.abc import Iterator

import numpy as np

from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A perfect difference set: each nonzero residue is the difference of exactly one pair of members.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)
BUCKET_SUFFIXES = 32_768


def iter_sorted_buckets(text: bytes, suffixes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the suffix array of the given start positions in consecutive buckets."""
    sample = CoverSample(text)
    prefix_keys = get_prefix_view(text, 8)[suffixes].view(">u8").astype(np.uint64)
    splitters = np.unique(prefix_keys[::BUCKET_SUFFIXES])
    bucket_ids = np.searchsorted(splitters, prefix_keys)
    for bucket_id in range(len(splitters) + 1):
        yield sample.sort(suffixes[bucket_ids == bucket_id])


def get_prefix_view(text: bytes, length: int) -> np.ndarray:
    """Return a view of each suffix's first `length` bytes, zero-padded past the end of the text."""
    return np.ndarray(len(text), f"S{length}", text + bytes(length), strides=(1,))


class CoverSample:
    """Ranks of the suffixes in the difference cover sample, computed by prefix doubling."""

    def __init__(self, text: bytes):
        self._heads = get_prefix_view(text, COVER_PERIOD)
        positions = np.add.outer(
            np.arange(0, len(text), COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        prefixes = self._heads[positions[positions < len(text)]]
        order = np.argsort(prefixes, kind="stable")
        self._ranks = np.empty_like(order)
        self._ranks[order] = _find_run_starts(prefixes[order])
        tied = _find_tied_indices(self._ranks)
        step = len(DIFFERENCE_COVER)
        while tied.size:
            self._ranks[tied] += _rank_within_group(
                self._ranks[tied], self._rank(tied + step)
            )
            tied = tied[_find_tied_indices(self._ranks[tied])]
            step = 2 * step

    def sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort any suffixes by their first `COVER_PERIOD` bytes, breaking ties by sample rank."""
        suffixes = suffixes[np.argsort(self._heads[suffixes], kind="stable")]
        ranks = _find_run_starts(self._heads[suffixes])
        tied = _find_tied_indices(ranks)
        ranks[tied] += self._smaller_in_tie(suffixes[tied], ranks[tied])
        sorted_suffixes = np.empty_like(suffixes)
        sorted_suffixes[ranks] = suffixes
        return sorted_suffixes

    def _smaller_in_tie(self, suffixes: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """For each suffix, count the smaller suffixes in its tie group.

        A suffix has one shift per cover member and is compared with all suffixes sharing that
        shift. Pairs with different residues are compared once. Pairs with the same residue are
        compared at every shift, so the extra counts are subtracted.
        """
        shifts = (np.array(DIFFERENCE_COVER) - suffixes[:, None]) % COVER_PERIOD
        members = (suffixes[:, None] + shifts) // COVER_PERIOD * len(
            DIFFERENCE_COVER
        ) + np.arange(len(DIFFERENCE_COVER))
        ranks = self._rank(members)
        counts_by_shift = _rank_within_group(
            (ties[:, None] * COVER_PERIOD + shifts).ravel(), ranks.ravel()
        )
        same_residue_counts = _rank_within_group(
            ties * COVER_PERIOD + shifts[:, 0], ranks[:, 0]
        )
        return (
            counts_by_shift.reshape(-1, len(DIFFERENCE_COVER)).sum(axis=1)
            - (len(DIFFERENCE_COVER) - 1) * same_residue_counts
        )

    def _rank(self, members: np.ndarray) -> np.ndarray:
        """Look up sample ranks. They decrease past the text's end so shorter suffixes sort first."""
        in_bounds = members < len(self._ranks)
        return np.where(in_bounds, self._ranks.take(members, mode="clip"), -members)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence. `values` must be sorted."""
    starts = np.arange(len(values))
    starts[1:] *= values[1:] != values[:-1]
    return np.maximum.accumulate(starts)


def _find_tied_indices(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


def _rank_within_group(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, count the smaller keys in its group."""
    composite_keys = (groups << 32) + keys
    order = np.argsort(composite_keys)
    counts = np.empty_like(order)
    counts[order] = _find_run_starts(composite_keys[order]) - _find_run_starts(
        groups[order]
    )
    return counts
