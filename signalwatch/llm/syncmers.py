"""Document fingerprinting with closed syncmers.

A k-mer (a substring of k characters) is a closed syncmer if its first or last s-mer has the
smallest hash. Selection is context-free, so a passage yields the same anchors in any document and
at any position, and consecutive anchors always overlap.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline_outer

from signalwatch.llm.corpus import apply_arrow_udf, whole_text
from signalwatch.llm.substrings import combine, sliding_reduce, substring_hashes

# Serialized anchor layout: the character offset from the previous anchor, and the k-mer hash.
_ANCHOR_DTYPE = np.dtype([("step", "u1"), ("hash", "<u4")])
_MAX_STEP = 255


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors for the given k-mer and s-mer lengths, with density ``2 / (k - s + 1)``."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.s < self.k <= self.s + _MAX_STEP):
            raise ValueError(
                f"k must exceed s by 1 to {_MAX_STEP}, and s be positive: {self}"
            )

    def anchors(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions (in code points) and 32-bit hashes of the closed syncmers."""
        if len(text) < self.k:
            return np.empty(0, np.int64), np.empty(0, np.uint32)
        smer_hashes = substring_hashes(text, self.s)
        last_offset = self.k - self.s
        min_hashes = sliding_reduce(smer_hashes, last_offset + 1, np.minimum)
        positions = np.flatnonzero(
            min_hashes
            == np.minimum(smer_hashes[:-last_offset], smer_hashes[last_offset:])
        )
        hashes = smer_hashes[positions + last_offset]
        for offset in range(0, last_offset, self.s):
            hashes = combine(hashes, smer_hashes[positions + offset])
        return positions, (hashes >> np.uint64(32)).astype(np.uint32)

    def fingerprint(self, text: str) -> str:
        """Encode the anchors as base64. Text too short to have any is hashed as a single anchor."""
        positions, hashes = self.anchors(text)
        if not len(positions):
            positions = np.zeros(1, np.int64)
            hashes = xxhash.xxh32_intdigest(text.encode())
        anchors = np.empty(len(positions), _ANCHOR_DTYPE)
        anchors["hash"] = hashes
        anchors["step"][0], anchors["step"][1:] = (
            positions[0],
            positions[1:] - positions[:-1],
        )
        return base64.b64encode(anchors.tobytes()).decode()


def decode_anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into anchor positions and hashes."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
    return anchors["step"].cumsum(dtype=np.int64), anchors["hash"]


def anchor_similarity(fingerprint: str, other: str) -> float:
    """Return the fraction (0 to 1) of both fingerprints' anchors that match by hash and position.

    The n-th occurrence of a hash is paired with its n-th occurrence in the other fingerprint. A
    match counts if its position shift is zero or equals that of an adjacent match. This includes
    moved passages but excludes isolated common phrases and hash collisions.
    """
    if fingerprint == other:
        return 1.0
    (positions, keys), (other_positions, other_keys) = map(
        _build_anchor_keys, (fingerprint, other)
    )
    match_idx = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    is_match = other_keys[match_idx] == keys
    if not is_match.any():
        return 0.0
    positions = positions[is_match]
    match_idx = match_idx[is_match]
    shifts = (other_positions[match_idx] - positions)[positions.argsort()]
    is_aligned = shifts == 0
    has_same_shift = shifts[1:] == shifts[:-1]
    is_aligned[1:] |= has_same_shift
    is_aligned[:-1] |= has_same_shift
    return 2 * int(is_aligned.sum()) / (len(keys) + len(other_keys))


def with_fingerprints(
    documents: DataFrame,
    compare_with: Sequence[str] = (),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, without a shuffle.

    For each text column NAME in ``compare_with``, also add ``NAME_fingerprint`` and ``near_NAME``,
    its similarity to ``text``. Identical texts have identical fingerprints and a similarity of 1.

    Null text is treated as an empty string. Rows are processed independently, so ids may be null
    or duplicated and the input may be empty. Input columns that share a name with an output column
    are replaced; all others are preserved.
    """
    output_types = {"fingerprint": "string"}
    for name in compare_with:
        output_types |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}

    def fingerprint_and_compare(text: str, *other_texts: str) -> list[tuple]:
        values = [text_fingerprint := syncmers.fingerprint(text)]
        for other_fingerprint in map(syncmers.fingerprint, other_texts):
            values += [
                other_fingerprint,
                anchor_similarity(text_fingerprint, other_fingerprint),
            ]
        return [tuple(values)]

    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in output_types.items()
    )
    text_cols = map(whole_text, ["text", *compare_with])
    result_col = apply_arrow_udf(
        fingerprint_and_compare, f"array<struct<{fields}>>", *text_cols
    )
    return documents.drop(*output_types).select("*", inline_outer(result_col))


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the similarity of two stored fingerprint columns, or null if either is null."""
    return apply_arrow_udf(
        lambda a, b: anchor_similarity(a, b) if a and b else None,
        "double",
        fingerprint,
        other,
    )


def _build_anchor_keys(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor positions and sorted keys, each packing a hash with its occurrence index."""
    positions, hashes = decode_anchors(fingerprint)
    order = hashes.argsort(kind="stable")
    hashes = hashes[order].astype(np.int64)
    return positions[order], (hashes << 31) + np.arange(
        len(hashes)
    ) - hashes.searchsorted(hashes)
