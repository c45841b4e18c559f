"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into
shards, and each shard is packed with a fixed number of open sequences to bound task memory.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    isnull,
    lit,
    pmod,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from signalwatch.llm.corpus import values_of, whole_text
from signalwatch.llm.staging import materialize, materialize_lookup, estimate_task_count
from signalwatch.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, default_tokenizer_path

SEQUENCE_TOKENS = 2048

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "token_ids")
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_PIECES_PER_BATCH = 1024
_SHARD_SHIFT = 36

# A (doc_id, piece) key is spread across shards if its rows would exceed this fraction of a shard.
_SKEW_THRESHOLD = 1 / 16


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids`` encoded as
    little-endian uint32. Only a document's first piece can be shorter than ``capacity``.

    Null or empty text produces one piece containing only ``end_id``, and long texts are never
    truncated. Null ids are passed through, and duplicate rows are each chunked, as multi-epoch
    mixes require. Other columns are ignored regardless of name, and empty input produces no pieces.
    """
    encoder = TextEncoder(
        documents.sparkSession, tokenizer_path or default_tokenizer_path()
    )
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Repeats of a document are adjacent in a multi-epoch mix, so one cache entry is enough.
        encode = lru_cache(maxsize=1)(encoder.encode)
        pieces = []
        for batch in batches:
            for doc_id, text in zip(*map(values_of, batch.columns), strict=True):
                pieces += _chunk_token_ids(doc_id, encode(text) + end_token, capacity)
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield _to_record_batch(pieces)
                    pieces = []
        if pieces:
            yield _to_record_batch(pieces)

    texts = documents.select(col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(chunk_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 16_384,
    shard_pieces: int = 65_536,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    Each shard is processed in runs sized to roughly fill the open sequences, longest piece first,
    so short pieces fill the space left by long ones. Ties are broken by id, piece and file
    position, so task retries are deterministic. Duplicate pieces are each packed, and null or
    skewed ids are spread across all shards.
    """
    if open_bins < 1 or shard_pieces < 1:
        raise ValueError(
            "packing needs at least one open sequence and one piece per shard"
        )
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    num_pieces = max(materialized.count(), 1)
    num_shards = math.ceil(num_pieces / shard_pieces)
    run_id = pmod("draw", lit(math.ceil(num_pieces / num_shards / (2 * open_bins))))
    base_sequence_id = shiftleft(spark_partition_id().cast("long"), _SHARD_SHIFT)
    sharded = (
        _with_shard_hash(
            materialized,
            math.ceil(_SKEW_THRESHOLD * shard_pieces),
            estimate_task_count(num_pieces),
        )
        .repartition(num_shards, "draw")
        .sortWithinPartitions(
            run_id, desc("row.length"), "row.doc_id", "row.piece", "position"
        )
        .select("row", "row.length", base_sequence_id.alias("sequence_id"))
    )
    output_schema = StructType([*sharded.schema, StructField("offset", LongType())])
    packed = sharded.mapInArrow(
        partial(_pack_shard, capacity, open_bins), output_schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def plan_packing(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Chunk and pack documents, replacing token ids with ``ids_crc32`` to avoid shuffling them."""
    pieces = chunk_documents(documents, tokenizer_path)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its ``token_ids`` and its pieces' ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns({"token_ids": token_ids, "offsets": col("pieces.offset")})
        .drop("pieces")
    )


class OpenBins:
    """Best-fit packing state for at most ``limit`` open sequences.

    A bitset indexes the free space: bit n is set while some open sequence has n tokens free.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence, or a new one, and return (bin id, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._open > self._limit:
            self._take(_lowest_bit(self._spaces))
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _with_shard_hash(
    materialized: DataFrame, max_rows_per_key: int, tasks: int
) -> DataFrame:
    """Return each ``row`` with its file ``position`` and the hash that selects its shard (``draw``).

    The hash is based on id and piece, so it is independent of the input partitioning. Skewed keys
    with more than ``max_rows_per_key`` rows hash the position instead.
    """
    metadata = materialized.metadataColumn("_metadata")
    file_prefix = substring_index(metadata["file_name"], "-", 2)
    keyed = materialized.select(
        struct("*").alias("row"),
        struct(file_prefix, metadata["row_index"]).alias("position"),
        xxhash64("doc_id", "piece").alias("key"),
    )
    skewed_keys = keyed.groupBy("key").count().where(col("count") > max_rows_per_key)
    shard_hash = when(isnull("count"), col("key")).otherwise(xxhash64("position"))
    return keyed.join(
        materialize_lookup(skewed_keys.coalesce(tasks)), "key", "left"
    ).withColumn("draw", shard_hash)


def _pack_shard(
    capacity: int, open_bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one shard's pieces. On input, ``sequence_id`` holds the shard's base sequence id."""
    bins = OpenBins(capacity, open_bins)
    for batch in batches:
        placements = np.array(
            [bins.place(length) for length in batch["length"].to_pylist()], np.int64
        )
        bin_ids, offsets = placements.reshape(-1, 2).T
        yield (
            batch.drop_columns("sequence_id")
            .append_column(
                "sequence_id", pa.array(batch["sequence_id"].to_numpy() + bin_ids)
            )
            .append_column("offset", pa.array(offsets))
        )


def _chunk_token_ids(
    doc_id: int | None, token_ids: bytes, capacity: int
) -> Iterator[tuple]:
    itemsize, start = TOKEN_ID_DTYPE.itemsize, 0
    for piece, end in enumerate(
        reversed(range(len(token_ids) // itemsize, 0, -capacity))
    ):
        yield doc_id, piece, start, end - start, token_ids[
            start * itemsize : end * itemsize
        ]
        start = end


def _to_record_batch(pieces: list[tuple]) -> pa.RecordBatch:
    columns = map(pa.array, zip(*pieces, strict=True), _PIECE_TYPES)
    return pa.record_batch(list(columns), names=_PIECE_COLUMNS)
