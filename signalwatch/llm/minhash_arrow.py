"""A numpy implementation of the per-shingle operations in ``minhash``, about four times as fast."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from signalwatch.llm.corpus import apply_arrow_udf
from signalwatch.llm.minhash import BITMAP_BITS, ROWS_PER_BAND, ShingleSimilarity
from signalwatch.llm.substrings import HASH_MULTIPLIER, substring_hashes
from signalwatch.tuning import computed_once

# Hash texts in slices that fit in the CPU cache.
_SLICE_BYTES = 2**15
_EMPTY_HASH = np.iinfo(np.uint64).max


class ArrowShingleSimilarity(ShingleSimilarity):
    """Arrow UDF variant with the same similarity and recall. Requires Python on the executors."""

    def buckets(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        bands = self.bands
        buckets = self._per_text(
            text_col, lambda *shingles: _band_keys(*shingles, bands)
        )
        return df.select(key_col, buckets.alias("buckets")).dropDuplicates([key_col])

    def bitmaps(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        shingle_chars = self.shingle_chars
        bits = self._per_text(text_col, _bitmaps)
        count = apply_arrow_udf(
            lambda text: _distinct_count(_shingle_hashes(text, shingle_chars)),
            "int",
            text_col,
        )
        return df.select(key_col, count.alias("count"), bits.alias("bits"))

    def first_alike(
        self, df: DataFrame, text_col: str, candidates_col: str
    ) -> DataFrame:
        shingle_chars = self.shingle_chars
        threshold = self.threshold

        def find_first_match(text: str, candidates: list[dict]) -> int | None:
            shingles = _shingle_hashes(text, shingle_chars)
            for candidate in candidates:
                other_shingles = _shingle_hashes(candidate["text"], shingle_chars)
                union_size = _distinct_count(np.concatenate([shingles, other_shingles]))
                intersection_size = (
                    _distinct_count(shingles)
                    + _distinct_count(other_shingles)
                    - union_size
                )
                if intersection_size / union_size >= threshold:
                    return candidate["id"]
            return None

        return computed_once(
            df,
            "partner",
            apply_arrow_udf(find_first_match, "bigint", text_col, candidates_col),
        )

    def _per_text(self, text_col: str, sketch_fn: Callable[..., np.ndarray]) -> Column:
        """Apply ``sketch_fn`` to each text's shingles and return the result as an array column."""
        shingle_chars = self.shingle_chars

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sketches = np.vstack(
                [
                    sketch_fn(*_shingles(chunk, shingle_chars))
                    for chunk in _iter_slices(texts)
                ]
            )
            offsets = np.arange(0, sketches.size + 1, sketches.shape[1], np.int32)
            return pa.ListArray.from_arrays(offsets, sketches.ravel().view(np.int64))

        return arrow_udf(compute_sketches, "array<bigint>")(text_col)


def _iter_slices(texts: pa.Array) -> Iterator[list[str]]:
    slice_ids = pc.binary_length(texts).to_numpy().cumsum() // _SLICE_BYTES
    start = 0
    for end in [*np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]:
        yield texts[start:end].to_pylist()
        start = end


def _pad_text(text: str, shingle_chars: int) -> str:
    """Pad a short text to the shingle size with a lone surrogate, which no valid text contains."""
    return text.ljust(shingle_chars, chr(0xD800))


def _shingle_hashes(text: str, shingle_chars: int) -> np.ndarray:
    return substring_hashes(_pad_text(text, shingle_chars), shingle_chars)


def _shingles(texts: list[str], shingle_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    texts = [_pad_text(text, shingle_chars) for text in texts]
    lengths = np.fromiter(map(len, texts), np.int64)
    hashes = substring_hashes("".join(texts), shingle_chars)
    valid_mask = np.ones(len(hashes), bool)
    valid_mask[lengths[:-1].cumsum()[:, None] - np.arange(1, shingle_chars)] = False
    return hashes[valid_mask], lengths - (shingle_chars - 1)


def _bin_indices(hashes: np.ndarray, counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each hash's flat index in a (text, bin) matrix whose bins partition the hash range."""
    indices = (hashes // np.uint64(_EMPTY_HASH // num_bins + 1)).view(np.int64)
    indices += np.repeat(np.arange(len(counts)) * num_bins, counts)
    return indices


def _band_keys(hashes: np.ndarray, counts: np.ndarray, bands: int) -> np.ndarray:
    """Compute LSH band keys with one-permutation MinHash.

    Each empty bin is densified with its own MinHash over the non-empty bins.
    """
    num_bins = bands * ROWS_PER_BAND
    minima = np.full((len(counts), num_bins), _EMPTY_HASH, np.uint64)
    np.minimum.at(minima.ravel(), _bin_indices(hashes, counts, num_bins), hashes)
    multipliers = np.full(num_bins, HASH_MULTIPLIER).cumprod()
    text_indices, empty_bins = np.nonzero(minima == _EMPTY_HASH)
    minima[text_indices, empty_bins] = minima.min(axis=1)[text_indices]
    minima[text_indices, empty_bins] = (
        minima[text_indices] * multipliers[empty_bins, None]
    ).min(axis=1)
    return (minima * multipliers).reshape(len(counts), bands, ROWS_PER_BAND).sum(axis=2)


def _bitmaps(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bits = np.zeros((len(counts), BITMAP_BITS), bool)
    bits.ravel()[_bin_indices(hashes, counts, BITMAP_BITS)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _distinct_count(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return 1 + np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1])
