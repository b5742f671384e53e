"""A keyed permutation of any range, computed independently per index (Black and Rogaway, 2002).

A Feistel network permutes a domain whose size is the smallest power of four that covers the range.
Cycle walking maps out-of-range values back into the range, in fewer than four steps on average.
"""

import hashlib

import numpy as np

from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply the keyed permutation of `range(size)`, or its inverse, to each index."""
    indices = np.asarray(indices, np.int64)
    if ((indices < 0) | (indices >= size)).any():
        raise ValueError(f"Only numbers from 0 to {size - 1} can be permuted.")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * ROUNDS), "<u8"
    )
    round_keys = round_keys[::-1] if inverse else round_keys
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while pending.size:
        permuted[pending] = _apply_feistel_network(
            permuted[pending], half_bits, round_keys
        )
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def _apply_feistel_network(
    values: np.ndarray, half_bits: int, round_keys: np.ndarray
) -> np.ndarray:
    shift = np.uint64(half_bits)
    mask = np.uint64((1 << half_bits) - 1)
    left, right = values >> shift, values & mask
    for round_key in round_keys:
        left, right = right, left ^ (_mix64(right + round_key) & mask)
    return (right << shift) | left


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published shifts and multipliers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
