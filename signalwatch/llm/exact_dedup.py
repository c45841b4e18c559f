"""Exact text deduplication with Patricia tries.

Texts are partitioned by length and content hash. Each task inserts the raw bytes of its texts into
a trie whose terminal nodes store the smallest id. The same step runs as a map-side combine, so
each task shuffles a text roughly once, however many duplicates it has.

A trie that exceeds its memory limit spills its largest subtree to Spark. Before the shuffle, this
only emits those texts early. After the shuffle, they are deferred to another pass.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    length,
    lit,
    lower,
    pmod,
    sha2,
    xxhash64,
)

from signalwatch.llm.corpus import values_of, whole_text
from signalwatch.llm.patricia import Entry, PatriciaTrie
from signalwatch.llm.staging import materialize

_NUM_SUBTREES = 64
_ENTRY_SCHEMA = "content binary, owner bigint, copies bigint, settled boolean"


def find_exact_copies(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = 96 * 2**20,
) -> DataFrame:
    """Find exact duplicates and mark the document to keep in each group.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. ``keep`` selects the smallest or the largest id among identical texts.
    ``trie_bytes`` limits the memory of each task's trie and does not affect the result. A single
    text is always held in memory, even if it exceeds the limit.

    Null text is treated as an empty string. A null id is kept only if its group has no other id.
    Duplicate rows all count towards the group size and get the same result. Other columns are
    ignored regardless of their names, and empty input produces an empty result.
    """
    # Bitwise NOT reverses the order of 64-bit integers and is its own inverse.
    sort_key = {"smallest": lambda ids: ids, "largest": bitwise_not}[keep]
    entries = documents.select(
        whole_text().cast("binary").alias("content"),
        sort_key(col("doc_id").cast("long")).alias("owner"),
        lit(1).cast("long").alias("copies"),
    )
    combined_df = _with_subtree(entries, 0).mapInArrow(
        partial(_combine_partition, trie_bytes), _ENTRY_SCHEMA
    )
    canonical_df = _deduplicate_entries(combined_df, trie_bytes).select(
        lower(F.hex("content")).alias("text_sha256"),
        sort_key(col("owner")).alias("keep_id"),
        col("copies").alias("group_size"),
    )
    return (
        documents.select("doc_id", sha2(whole_text(), 256).alias("text_sha256"))
        .join(canonical_df, "text_sha256", "left")
        .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def _with_subtree(entries: DataFrame, seed: int) -> DataFrame:
    """Assign entries to subtrees by hash, so common text prefixes do not cause skew."""
    subtree_id = pmod(xxhash64(lit(seed), "content"), lit(_NUM_SUBTREES))
    return entries.select(subtree_id.alias("subtree"), "content", "owner", "copies")


def _deduplicate_entries(entries: DataFrame, trie_bytes: int) -> DataFrame:
    """Return one entry per distinct text, with ``content`` replaced by its SHA-256 digest."""
    result_df, num_partitions_arg = None, ()
    for seed in count(1):
        partition_keys = (length("content"), xxhash64(lit(-seed), "content"))
        pass_df = materialize(
            _with_subtree(
                entries.repartition(*num_partitions_arg, *partition_keys), seed
            ).mapInArrow(partial(_deduplicate_partition, trie_bytes), _ENTRY_SCHEMA)
        )
        resolved_df = pass_df.where("settled")
        entries = pass_df.where("NOT settled")
        result_df = resolved_df if result_df is None else result_df.union(resolved_df)
        num_pending, pending_bytes = entries.agg(
            F.count("*"), F.sum(length("content"))
        ).first()
        if not num_pending:
            return result_df
        estimated_bytes = pending_bytes + 2 * PatriciaTrie.NODE_BYTES * num_pending
        num_partitions_arg = (
            min(math.ceil(2 * estimated_bytes / trie_bytes), num_pending),
        )


class _BoundedTrie:
    """A trie whose subtrees share a memory limit and can be spilled individually."""

    def __init__(self, limit: int) -> None:
        self.subtrees: dict[int, PatriciaTrie] = {}
        self._room = limit

    def insert(self, subtree_id: int, entry: Entry) -> None:
        if subtree_id not in self.subtrees:
            self.subtrees[subtree_id] = PatriciaTrie()
        trie = self.subtrees[subtree_id]
        self._room += trie.memory
        trie.insert(*entry)
        self._room -= trie.memory

    def spill(self) -> Iterator[tuple[int, PatriciaTrie]]:
        """Evict and yield the largest subtrees until the rest fit in memory or one text remains."""
        while (
            self._room < 0 and sum(trie.strings for trie in self.subtrees.values()) > 1
        ):
            largest_id = max(
                self.subtrees, key=lambda subtree_id: self.subtrees[subtree_id].memory
            )
            self._room += self.subtrees[largest_id].memory
            yield largest_id, self.subtrees.pop(largest_id)


def _combine_partition(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within a partition before the shuffle (map-side combine)."""
    root = _BoundedTrie(limit)
    for batch in batches:
        for subtree_id, *entry in zip(*map(values_of, batch.columns), strict=True):
            root.insert(subtree_id, entry)
            for _, trie in root.spill():
                yield _to_record_batch(trie.entries(), settled=False)
    for trie in root.subtrees.values():
        yield _to_record_batch(trie.entries(), settled=False)


def _deduplicate_partition(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the subtrees that stay in memory and defer spilled ones to the next pass."""
    root, spilled_ids = _BoundedTrie(limit), set()
    for batch in batches:
        deferred_entries = []
        for subtree_id, *entry in zip(*map(values_of, batch.columns), strict=True):
            if subtree_id in spilled_ids:
                deferred_entries.append(entry)
                continue
            root.insert(subtree_id, entry)
            for spilled_id, trie in root.spill():
                spilled_ids.add(spilled_id)
                yield _to_record_batch(trie.entries(), settled=False)
        if deferred_entries:
            yield _to_record_batch(deferred_entries, settled=False)
    for trie in root.subtrees.values():
        hashed_entries = (
            (hashlib.sha256(text).digest(), *rest) for text, *rest in trie.entries()
        )
        yield _to_record_batch(hashed_entries, settled=True)


def _to_record_batch(entries: Iterable[Entry], settled: bool) -> pa.RecordBatch:
    contents, canonical_ids, counts = zip(*entries, strict=True)
    return pa.record_batch(
        {
            "content": pa.array(contents, pa.binary()),
            "owner": pa.array(canonical_ids, pa.int64()),
            "copies": pa.array(counts, pa.int64()),
            "settled": pa.repeat(settled, len(contents)),
        }
    )
