"""Near-duplicate detection with SimHash and deletion-variant signatures.

Two fingerprints within Hamming distance d differ by at most one bit in at least one of d // 2 + 1
segments. Each segment is therefore indexed once per bit, with that bit as a wildcard, so an
equi-join on these 64 variants finds every such pair. The segments are almost twice as long as the
d + 1 segments that exact matching would need, which gives far fewer false candidate pairs.

With billions of fingerprints, thousands still collide on each variant by chance. These large
buckets are sorted by bands of their remaining bits, and only fingerprints that match on a band are
compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from signalwatch.llm.components import find_component_roots, with_roots
from signalwatch.llm.corpus import (
    document_key,
    apply_arrow_udf,
    lookup_rows_by_key,
    whole_text,
)
from signalwatch.llm.staging import materialize, materialize_lookup, estimate_task_count

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_VARIANT_KEYS = ["wildcard", "segment"]

# Number of tasks used to count variants for each task's worth of fingerprints.
_VARIANT_TASKS = 16

# If more than this fraction of a tile matches on a band, those rows are likely near duplicates.
_DENSITY_THRESHOLD = 1 / 32


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash by a strict bitwise majority vote over shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count once
    per occurrence. Text with fewer than ``shingle_words`` words forms a single shingle, and text
    with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, whose document is ``kept``.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. ``component_id`` is null only if all ids in the component are null. Duplicate rows
    get the same result, and ties between different texts with the same id go to the smaller
    ``text_hash``. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    fingerprint = apply_arrow_udf(
        partial(simhash, shingle_words=shingle_words),
        "bigint",
        whole_text().cast("binary"),
    )
    fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    roots = link_fingerprints(fingerprints.select("fingerprint"), max_distance)
    num_tasks = estimate_task_count(fingerprints.count())
    components_df = materialize(
        with_roots(fingerprints, roots, "fingerprint").coalesce(num_tasks)
    )
    canonical_key = min_by("key", struct(col("key.doc_id").isNull(), "key"))
    canonical_df = components_df.groupBy("root").agg(canonical_key.alias("first"))
    return components_df.join(
        materialize(canonical_df.coalesce(num_tasks)), "root"
    ).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
        "key.text_hash",
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified input row per component found by ``find_near_duplicates``."""
    components_df = find_near_duplicates(documents, shingle_words, max_distance)
    canonical_keys = components_df.where("kept").select(
        struct("doc_id", "text_hash").alias("key")
    )
    return lookup_rows_by_key(documents, document_key(), canonical_keys.distinct())


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_join_rows: int = 64,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return the component ``root`` of each fingerprint (``node``) connected to a smaller one.

    Variants shared by at most ``max_join_rows`` fingerprints are handled by a self-join. Hot keys
    above that limit are split into blocks of about ``tile_rows``, and each pair of blocks (a tile)
    is reduced to a spanning forest, so a large group of near duplicates neither overloads a task
    nor emits all of its pairs. Neither parameter affects the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    segment_masks = _segment_masks(max_distance)
    num_tasks = estimate_task_count(fingerprints.count())
    variants = _generate_variants(
        materialize(fingerprints.distinct().coalesce(num_tasks)), segment_masks
    )
    hot_keys = (
        variants.groupBy(*_VARIANT_KEYS).count().where(col("count") > max_join_rows)
    )
    hot_keys = materialize_lookup(hot_keys.coalesce(num_tasks * _VARIANT_TASKS))
    join_edges = _link_by_self_join(
        variants.join(hot_keys, _VARIANT_KEYS, "left_anti"), segment_masks, max_distance
    )
    tile_edges = _link_by_tiling(
        variants.join(hot_keys, _VARIANT_KEYS), max_distance, tile_rows
    )
    return find_component_roots(join_edges.union(tile_edges), num_tasks)


def _segment_masks(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    boundaries = [
        _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ]
    return [2**end - 2**start for start, end in zip(boundaries, boundaries[1:])]


def _signed_long_literal(mask: int) -> Column:
    return lit(
        mask - 2**_FINGERPRINT_BITS if mask >> (_FINGERPRINT_BITS - 1) else mask
    ).cast("long")


def _generate_variants(fingerprints: DataFrame, segment_masks: list[int]) -> DataFrame:
    """Explode each fingerprint into one row per ``wildcard`` bit, masked out of its ``segment``."""
    variant_masks = [
        mask ^ (1 << bit)
        for mask in segment_masks
        for bit in range(_FINGERPRINT_BITS)
        if mask >> bit & 1
    ]
    wildcards = posexplode(array(*map(_signed_long_literal, variant_masks))).alias(
        "wildcard", "mask"
    )
    segment = col("fingerprint").bitwiseAND(col("mask")).alias("segment")
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints.repartition(num_partitions, "fingerprint")
    return repartitioned_df.select("*", wildcards).select(
        "fingerprint", "wildcard", segment
    )


def _link_by_self_join(
    variants: DataFrame, segment_masks: list[int], max_distance: int
) -> DataFrame:
    """Return pairs within ``max_distance``, emitting each only for its first shared variant."""
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    first_variant_conditions = []
    for mask in segment_masks:
        segment_diff = diff_bits.bitwiseAND(_signed_long_literal(mask))
        lowest_bit = (mask & -mask).bit_length() - 1
        is_first = (segment_diff != 0) | (col("wildcard") == lowest_bit)
        is_in_segment = col("wildcard").between(lowest_bit, mask.bit_length() - 1)
        first_variant_conditions.append(
            when(bit_count(segment_diff) <= 1, is_in_segment & is_first)
        )
    right_df = variants.withColumnRenamed("fingerprint", "other")
    return (
        variants.join(right_df.hint("merge"), _VARIANT_KEYS)
        .where(col("fingerprint") < col("other"))
        .where(
            (bit_count(diff_bits) <= max_distance) & coalesce(*first_variant_conditions)
        )
        .select("fingerprint", "other")
    )


def _link_by_tiling(
    variants: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    num_blocks = greatest(ceil(col("count") / tile_rows), lit(2))
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other_part")
    return (
        variants.withColumn("other_part", explode(sequence(lit(0), num_blocks - 1)))
        .where(block != other_block)
        .select(
            *_VARIANT_KEYS,
            "fingerprint",
            least(block, other_block),
            greatest(block, other_block),
        )
        .toDF(*_VARIANT_KEYS, "fingerprint", "low_part", "high_part")
        .groupBy(*_VARIANT_KEYS, "low_part", "high_part")
        .applyInArrow(
            lambda tile: _spanning_forest(tile["fingerprint"].to_numpy(), max_distance),
            "fingerprint bigint, other bigint",
        )
    )


def _spanning_forest(fingerprints: np.ndarray, max_distance: int) -> pa.Table:
    """Return edges from the smallest fingerprint in each component to every other member."""
    sorted_fingerprints = np.sort(fingerprints)
    roots = np.arange(len(sorted_fingerprints))
    for edges in _iter_tile_links(sorted_fingerprints.view(np.uint64), max_distance):
        _union_components(roots, *edges)
    is_non_root = roots < np.arange(len(sorted_fingerprints))
    return pa.table(
        [sorted_fingerprints[roots[is_non_root]], sorted_fingerprints[is_non_root]],
        names=["fingerprint", "other"],
    )


def _iter_tile_links(
    tile: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of edges between tile indices, enough to recover all connected components.

    Two fingerprints within Hamming distance d match on at least one of d + 1 bands, so sorting by
    that band puts them in the same run. Short runs are compared pairwise. Long runs would produce
    too many edges, so they use flood fill instead.
    """
    is_dense = np.zeros(len(tile), bool)
    for mask in _part_masks(tile, max_distance + 1):
        order = (tile & mask).argsort()
        sorted_tile = tile[order]
        _, run_lengths = np.unique(sorted_tile & mask, return_counts=True)
        in_long_run = np.repeat(
            run_lengths > max(_DENSITY_THRESHOLD * len(tile), 1), run_lengths
        )
        is_dense[order[in_long_run]] = True
        run_ends = np.repeat(run_lengths.cumsum(), run_lengths)
        indices, offset = np.flatnonzero(~in_long_run), 1
        while len(indices := indices[indices + offset < run_ends[indices]]):
            is_near = (
                np.bitwise_count(sorted_tile[indices] ^ sorted_tile[indices + offset])
                <= max_distance
            )
            yield order[indices[is_near]], order[indices[is_near] + offset]
            offset += 1
    yield _flood_fill(tile, np.flatnonzero(is_dense), max_distance)


def _part_masks(tile: np.ndarray, num_bands: int) -> list[np.uint64]:
    """Split the bits that vary within the tile into ``num_bands`` bands and return their masks."""
    bits = np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64)
    varying_bits = bits[bits & np.bitwise_or.reduce(tile ^ tile[0]) != 0]
    return [band.sum() for band in np.array_split(varying_bits, num_bands)]


def _flood_fill(
    tile: np.ndarray, indices: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each index to the first index in its component, comparing each pair at most once."""
    unvisited = tile[indices]
    sources = []
    targets = []
    while len(indices) > 1:
        component = [indices[0]]
        indices = indices[1:]
        unvisited = unvisited[1:]
        for member in component:
            is_near = np.bitwise_count(unvisited ^ tile[member]) <= max_distance
            if is_near.any():
                component.extend(indices[is_near])
                indices = indices[~is_near]
                unvisited = unvisited[~is_near]
        targets.extend(component[1:])
        sources.extend(component[:1] * (len(component) - 1))
    return np.array(sources, np.int64), np.array(targets, np.int64)


def _union_components(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> None:
    """Union the components of each edge in place, using the smallest index in each as its root."""
    while (is_unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
