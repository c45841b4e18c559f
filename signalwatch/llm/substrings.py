"""Vectorised hashing of all fixed-length substrings (character n-grams) of a text."""

from collections.abc import Callable

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def substring_hashes(text: str, length: int) -> np.ndarray:
    """Return a 64-bit hash of each substring of ``length`` code points. High bits are best mixed."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return sliding_reduce(
        (code_points + np.uint64(1)) * HASH_MULTIPLIER, length, combine
    )


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise."""
    mixed = left >> np.uint64(32)
    mixed ^= left
    mixed *= HASH_MULTIPLIER
    mixed += right
    return mixed


def sliding_reduce(
    values: np.ndarray, window_size: int, merge_fn: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the window at each step."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge_fn(values[:-step], values[step:])
        current_size = current_size + step
    return values
