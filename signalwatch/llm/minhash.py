"""MinHash LSH and exact Jaccard similarity over character shingles, as Spark expressions."""

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    bit_count,
    bit_or,
    coalesce,
    col,
    encode,
    exists,
    explode,
    expm1,
    expr,
    first,
    greatest,
    isnotnull,
    length,
    lit,
    sequence,
    shiftright,
    size,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from signalwatch.tuning import computed_once

ROWS_PER_BAND = 4
BITMAP_BITS = 4096

# Shingle aggregation is a third faster when all of a task's groups fit in Spark's fast hash map.
AGGREGATION_SETTINGS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}

_BYTES_PER_CHAR = 4
_CLASS_BITS = 3
_MASK_SEED = 23
_BITMAP_SIDE = math.isqrt(BITMAP_BITS // 64)

# A text is considered repetitive if its ratio of distinct shingles is below this value.
_TYPICAL_DISTINCT_RATIO = 0.85


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches strings whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A string shorter than the shingle size is treated as a single shingle. Strings with similarity
    J share a bucket with a probability of about ``1 - (1 - J**4) ** bands``: with the defaults,
    0.995 at the threshold and 0.99998 at 0.9. Eight-character shingles keep unrelated prose from
    landing in the same bucket.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_chars < 1 or self.bands < 1:
            raise ValueError(f"needs a threshold in (0, 1] and positive sizes: {self}")

    def first_alike(
        self, df: DataFrame, text_col: str, candidates_col: str
    ) -> DataFrame:
        """Add ``partner``: the ``id`` of the first candidate whose ``text`` matches, or null.

        Similarity is computed exactly, on the full shingle sets.
        """

        def is_similar(other_shingles: Column) -> Column:
            total_size = size("shingles").cast("long") + size(other_shingles)
            intersection_size = size("shingles") - size(
                array_except("shingles", other_shingles)
            )
            return total_size - 2 * intersection_size <= self._max_difference(
                total_size
            )

        def keep_first_match(acc: Column, candidate: Column) -> Column:
            is_match = exists(array(self._shingles(candidate.text)), is_similar)
            return coalesce(acc, when(is_match, candidate.id))

        match_id = aggregate(candidates_col, lit(None).cast("long"), keep_first_match)
        with_shingles = computed_once(df, "shingles", self._shingles(col(text_col)))
        return computed_once(with_shingles, "partner", match_id).drop("shingles")

    def bitmaps(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Return the shingle ``count`` and the shingle hash bitmap (``bits``) for each key.

        The count is an upper bound on the distinct shingles, which is all ``unless_unlike`` needs.
        Building sets is expensive, so the count includes duplicates unless the bitmap shows that
        the text is repetitive. Rows with the same key must have the same text.
        """
        indices = range(_BITMAP_SIDE)
        count = col("count")
        column_index = f"int(shingle_hash >> 8 & {_BITMAP_SIDE - 1})"
        # Select the word with shifts, since branching on a hash defeats CPU branch prediction.
        bit_exprs = [
            f"shiftleft({2**n}L >> {column_index} & 1, int(shingle_hash >>> 58))"
            for n in indices
        ]
        words = [
            expr(f"bit_or(if(row = {row}, w{n}, 0))")
            for row in indices
            for n in indices
        ]
        popcount = F.sum(sum(bit_count(f"w{n}") for n in indices))
        texts = _deduplicate_by_key(df, key_col, text_col)
        total_shingles = greatest(length(text_col) - (self.shingle_chars - 1), lit(1))
        bitmaps = (
            self._shingle_hashes(
                computed_once(texts, "count", total_shingles), text_col
            )
            .groupBy(
                key_col,
                count,
                col("shingle_hash").bitwiseAND(_BITMAP_SIDE - 1).alias("row"),
            )
            .agg(*(bit_or(expr(bit_exprs[n])).alias(f"w{n}") for n in indices))
            .groupBy(key_col, count)
            .agg(array(*words).alias("bits"), popcount.alias("filled"))
        )
        expected_popcount = -BITMAP_BITS * expm1(
            -_TYPICAL_DISTINCT_RATIO * count / BITMAP_BITS
        )
        is_repetitive = (col("filled") < expected_popcount) & isnotnull(text_col)
        refined_count = when(
            is_repetitive, size(self._shingles(col(text_col)))
        ).otherwise(count)
        with_texts = bitmaps.join(texts.hint("merge"), key_col, "left")
        return with_texts.select(key_col, refined_count.alias("count"), "bits")

    def unless_unlike(self, pairs: DataFrame) -> DataFrame:
        """Filter out pairs whose ``bits`` and ``other_bits`` bitmaps rule out a match.

        Each differing bit implies a differing shingle, so there are no false negatives. The bitmap
        columns are replaced by their Hamming ``distance``.
        """
        word_distances = zip_with(
            "bits", "other_bits", lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        max_distance = self._max_difference(
            col("count").cast("long") + col("other_count")
        )
        return (
            pairs.withColumn(
                "distance", aggregate(word_distances, lit(0), lambda acc, x: acc + x)
            )
            .where(col("distance") <= max_distance)
            .drop("count", "bits", "other_count", "other_bits")
        )

    def buckets(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Return the LSH ``buckets`` for each key, one per band.

        Rows with the same key must have the same text.

        Each hash function XORs the shingle hash with a mask. The minimum is computed in two stages,
        first within each class of hashes with the same high bits and then across classes, so masks
        that differ only in those bits share the per-shingle work.
        """
        low_masks, high_masks = self._masks()
        shingle_hash = col("shingle_hash")
        class_minima = [
            F.min(shingle_hash.bitwiseXOR(mask)).alias(f"least_{n}")
            for n, mask in enumerate(low_masks)
        ]
        signature = [
            F.min(col(f"least_{n}").bitwiseXOR(mask))
            for n in range(len(low_masks))
            for mask in high_masks
        ]
        band_hashes = [
            xxhash64(*signature[band * ROWS_PER_BAND : (band + 1) * ROWS_PER_BAND])
            for band in range(self.bands)
        ]
        return (
            self._shingle_hashes(_deduplicate_by_key(df, key_col, text_col), text_col)
            .groupBy(key_col, shiftright(shingle_hash, 64 - _CLASS_BITS))
            .agg(*class_minima)
            .groupBy(key_col)
            .agg(array(*band_hashes).alias("buckets"))
        )

    def _max_difference(self, total_size: Column) -> Column:
        """Return the maximum symmetric difference between two matching sets of this total size."""
        return total_size * ((1 - self.threshold) / (1 + self.threshold)) + 1e-7

    def _starts(self, encoded: Column) -> Column:
        """Return the shingle start offsets. A fixed-width encoding allows constant-time slicing."""
        last_start = length(encoded) - self.shingle_chars * _BYTES_PER_CHAR + 1
        return sequence(lit(1), greatest(last_start, lit(1)), lit(_BYTES_PER_CHAR))

    def _hash(self, encoded: Column, start: Column) -> Column:
        return xxhash64(
            substring(encoded, start, lit(self.shingle_chars * _BYTES_PER_CHAR))
        )

    def _shingle_hashes(self, df: DataFrame, text_col: str) -> DataFrame:
        encoded = col("chars")
        return (
            df.withColumn("chars", encode(text_col, "UTF-32"))
            .withColumn("start", explode(self._starts(encoded)))
            .withColumn("shingle_hash", self._hash(encoded, col("start")))
        )

    def _shingles(self, text: Column) -> Column:
        """Return the distinct shingle hashes.

        The outer ``transform`` binds the encoded text once, which avoids a copy per shingle.
        """

        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self._starts(encoded), lambda start: self._hash(encoded, start)
            )

        return array_distinct(
            transform(array(encode(text, "UTF-32")), hash_shingles)[0]
        )

    def _masks(self) -> tuple[list[int], list[int]]:
        """Return the low-bit and high-bit masks. Each combination defines one hash function."""
        num_classes = 2**_CLASS_BITS
        low_bits = 64 - _CLASS_BITS
        num_low_masks = -(-self.bands * ROWS_PER_BAND // num_classes)
        spacing = 2**low_bits // num_low_masks
        rng = random.Random(_MASK_SEED)
        # Widely spaced masks select different shingles, which keeps the bands independent.
        low_masks = [
            n * spacing + rng.randrange(spacing // 4) for n in range(num_low_masks)
        ]
        return low_masks, [(n << low_bits) - 2**63 for n in range(num_classes)]


def _deduplicate_by_key(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Keep one text per key, partitioned by key so that shingle aggregations need no shuffle."""
    return df.groupBy(key_col).agg(first(text_col).alias(text_col))
