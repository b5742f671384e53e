"""Minimizer anchors for co-locating identical substrings without shuffling every suffix.

A string's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its fixed-length
substrings. Identical strings have the same anchor, and adjacent windows usually share one.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of windows processed per chunk. This also caps the run length, regardless of text length.
CHUNK_BYTES = 16_384
# An odd base for the polynomial hash: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_RUN_FIELDS = ("anchor", "start", "n_starts", "occurrences")


def find_anchor_runs(data: Column, window_length: int, anchor_length: int) -> Column:
    """Group consecutive sliding windows of `window_length` bytes into runs that share an `anchor`.

    Each run has its first offset (`start`), its window count (`n_starts`) and the number of anchor
    `occurrences` it spans. With a single occurrence, the anchor is at a different position in each
    window, so the run's windows are all distinct.
    """

    @F.arrow_udf(f"array<struct<{', '.join(f'{name} long' for name in _RUN_FIELDS)}>>")
    def compute_runs(texts: pa.Array) -> pa.Array:
        empty = np.empty((len(_RUN_FIELDS), 0), np.int64)
        runs_per_text = [
            np.hstack(
                [empty, *_iter_anchor_runs(text.as_py(), window_length, anchor_length)]
            )
            for text in texts
        ]
        offsets = np.cumsum(
            [0, *(runs.shape[1] for runs in runs_per_text)], dtype=np.int32
        )
        run_structs = pa.StructArray.from_arrays(
            list(np.hstack([empty, *runs_per_text])), _RUN_FIELDS
        )
        return pa.ListArray.from_arrays(offsets, run_structs)

    return compute_runs(data)


def _iter_anchor_runs(
    text: bytes, window_length: int, anchor_length: int
) -> Iterator[np.ndarray]:
    for offset in range(0, len(text) - window_length + 1, CHUNK_BYTES):
        chunk = np.frombuffer(
            text[offset : offset + CHUNK_BYTES + window_length - 1], np.uint8
        )
        hashes = _sliding_reduce(
            _extend_hash, chunk * np.uint64(_HASH_BASE), anchor_length
        )
        anchors = _sliding_reduce(
            lambda a, b, _: np.minimum(a, b), hashes, window_length - anchor_length + 1
        )
        anchor_changed = anchors[1:] != anchors[:-1]
        bounds = np.flatnonzero(np.concatenate([[True], anchor_changed, [True]]))
        # Count an occurrence when it is about to slide out of the window, or when its run ends.
        anchor_exits = hashes[: len(anchors)] == anchors
        anchor_exits[bounds[1:] - 1] = True
        starts = bounds[:-1]
        occurrences = np.add.reduceat(anchor_exits, starts, dtype=np.int64)
        yield np.array(
            [
                anchors[starts].view(np.int64),
                starts + offset,
                bounds[1:] - starts,
                occurrences,
            ]
        )


def _extend_hash(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_BASE, distance, 1 << 64)) + right


def _sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        distance = min(covered, width - covered)
        values = combine(values[:-distance], values[distance:], distance)
        covered += distance
    return values
