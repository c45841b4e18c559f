"""Test SimHash fingerprints and connected components against a brute-force reference."""

import random

import pytest
import xxhash

from signalwatch.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    link_fingerprints,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import replace_random_words, reference_cluster_indices, random_text


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + 4]), seed=42)
        for n in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_components_match_reference(documents):
    rng = random.Random(0)
    original = random_text(rng, 600)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a b c",
        "a b c d e",
        "ab " * 70_000,
    ]
    texts += [replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(40)]
    fingerprints = list(map(plain_fingerprint, texts))
    roots = reference_cluster_indices(fingerprints, lambda a, b: distance(a, b) <= 4)
    assert 8 < len(set(roots.values())) < len(set(fingerprints))
    assert_same_rows(
        find_near_duplicates(documents(enumerate(texts))).drop("text_hash").collect(),
        [(n, to_signed_int64(fingerprints[n]), roots[n], roots[n] == n) for n in roots],
    )


@pytest.mark.parametrize(("max_distance", "join_rows"), [(4, 64), (4, 1), (3, 1000)])
def test_finds_all_links_regardless_of_which_bits_differ(
    spark, max_distance, join_rows
):
    rng, fingerprints = random.Random(1), set()

    def flip_random_bits(bits: int, count: int) -> int:
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    for cluster_size in [2] * 60 + [150]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            flip_random_bits(centre, rng.randint(1, 3)) for _ in range(cluster_size)
        }
    fingerprints = sorted(fingerprints)
    roots = reference_cluster_indices(
        fingerprints, lambda a, b: distance(a, b) <= max_distance
    )
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    assert_same_rows(
        link_fingerprints(
            fingerprints_df, max_distance, join_rows, tile_rows=25
        ).collect(),
        [(fingerprints[n], fingerprints[roots[n]]) for n in roots if roots[n] != n],
    )


def test_finds_all_links_in_a_skewed_segment_bucket(spark):
    rng, fingerprints = random.Random(2), set()
    for _ in range(500):
        bits = rng.getrandbits(43) << 21
        # Flip at least two bits in each other segment, so only the skewed one finds these links.
        for _ in range(rng.randint(1, 5)):
            fingerprints.add(to_signed_int64(bits))
            flip_positions = rng.sample(range(21, 42), 2)
            flip_positions += rng.sample(range(42, 64), rng.choice([2, 2, 3]))
            bits ^= sum(1 << bit for bit in flip_positions)
    fingerprints = sorted(fingerprints)
    roots = reference_cluster_indices(fingerprints, lambda a, b: distance(a, b) <= 4)
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    assert_same_rows(
        link_fingerprints(fingerprints_df, 4).collect(),
        [(fingerprints[n], fingerprints[roots[n]]) for n in roots if roots[n] != n],
    )


def test_deduplication_keeps_one_row_per_component(documents):
    rows = [
        (None, "a b"),
        (3, "A B"),
        (3, "A B"),
        (4, "a  b"),
        (None, "c"),
        (None, "d"),
        (9, None),
    ]
    deduplicated_rows = (
        drop_near_copies(documents(rows)).select("doc_id", "text", "key").collect()
    )
    expected = [(3, "A B"), (None, "c"), (None, "d"), (9, None)]
    assert_same_rows(deduplicated_rows, [(*row, "extra") for row in expected])


def test_deduplication_handles_empty_input(documents):
    assert drop_near_copies(documents([])).isEmpty()
