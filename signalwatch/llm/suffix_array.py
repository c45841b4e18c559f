"""Find token sequences shared by multiple token streams using a suffix array."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array to ``depth`` by prefix doubling and return it with each entry's group id.

    Suffixes in a group are adjacent and share their first ``depth`` tokens. A longer repeat is a
    chain of overlapping repeats of that length, so sorting deeper would find no additional matches.
    """
    keys, prefix_length = tokens, 1
    while True:
        suffixes = keys.argsort()
        sorted_keys = keys[suffixes]
        group_ids = np.ones(len(keys), np.int64)
        group_ids[1:] += np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        if prefix_length >= depth:
            return suffixes, group_ids
        ranks = np.empty_like(group_ids)
        ranks[suffixes] = group_ids
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(ranks) + 1)
        prefix_length = prefix_length + step
        keys[:-step] += ranks[step:]


def find_shared_shingles(
    tokens: np.ndarray, stream_ids: np.ndarray, length: int, min_streams: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the stream count for each shingle in ``min_streams`` or more streams.

    ``tokens`` holds the concatenated streams. ``stream_ids`` holds the stream id at every valid
    shingle start position, and -1 elsewhere.
    """
    suffixes, group_ids = build_suffix_array(tokens, length)
    is_valid_start = stream_ids[suffixes] >= 0
    suffixes = suffixes[is_valid_start]
    group_ids = group_ids[is_valid_start]
    is_repeated = np.bincount(group_ids)[group_ids] >= min_streams
    suffixes = suffixes[is_repeated]
    group_ids = group_ids[is_repeated]
    _, distinct_idx = np.unique(
        group_ids * len(tokens) + stream_ids[suffixes], return_index=True
    )
    _, first_idx, stream_counts = np.unique(
        group_ids[distinct_idx], return_index=True, return_counts=True
    )
    return (
        suffixes[distinct_idx[first_idx]][stream_counts >= min_streams],
        stream_counts[stream_counts >= min_streams],
    )
