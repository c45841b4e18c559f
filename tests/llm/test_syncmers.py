"""Test closed syncmers against their definition."""

import random

import pytest

from signalwatch.llm.substrings import substring_hashes
from signalwatch.llm.syncmers import (
    Syncmers,
    fingerprint_similarity,
    anchor_similarity,
    decode_anchors,
    with_fingerprints,
)
from tests.llm.texts import random_text


@pytest.mark.parametrize(("k", "s"), [(32, 8), (11, 3), (2, 1)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(k, s):
    text = random_text(random.Random(0), 200) + "😀" + "a" * 50
    syncmers = Syncmers(k, s)
    expected = []
    for start in range(len(text) - k + 1):
        smer_hashes = [
            substring_hashes(text[n : n + s], s)[0]
            for n in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            expected.append((start, syncmers.anchors(text[start : start + k])[1][0]))
    positions, hashes = decode_anchors(syncmers.fingerprint(text))
    assert list(zip(positions, hashes, strict=True)) == expected
    assert max(positions[1:] - positions[:-1]) <= k - s


def test_similarity_is_fraction_of_shared_text_regardless_of_position():
    rng = random.Random(1)
    first, second, unrelated = (random_text(rng, 2000) for _ in range(3))
    base_fingerprint = Syncmers().fingerprint(first + second)
    texts = [second + first, first + unrelated, unrelated + first, unrelated]
    similarities = [
        anchor_similarity(base_fingerprint, Syncmers().fingerprint(text))
        for text in texts
    ]
    assert similarities == pytest.approx([1, 0.5, 0.5, 0], abs=0.03)


def test_with_fingerprints_handles_edge_case_rows(documents):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (None, None, ""),
        (1, "a", "a"),
        (1, "a", "a"),
        (2, "a", "b"),
        (3, long_text, f"Now {long_text}"),
    ]
    result_df = with_fingerprints(
        documents(rows, ("doc_id", "text", "old")), compare_with=["old"]
    )
    similarity_col = fingerprint_similarity("fingerprint", "old_fingerprint")
    actual = result_df.select("near_old", similarity_col, "score").collect()
    assert [similarity for similarity, _, _ in actual] == pytest.approx(
        [1, 1, 1, 0, 1], abs=1e-3
    )
    assert all(
        similarity == recomputed and extra == "extra"
        for similarity, recomputed, extra in actual
    )
    assert with_fingerprints(documents([])).isEmpty()
