"""Test sequence packing with an exact round trip and against a reference best-fit algorithm."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from signalwatch.llm.packing import (
    OpenBins,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packing,
)
from signalwatch.llm.queries import packed_sequences
from signalwatch.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, default_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.texts import random_text


def decode_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    parts = [
        "a",
        "The",
        "'s",
        "'",
        "12",
        " ",
        " ",
        "\n",
        " ",
        "é",
        "痛",
        "😀",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=length)) for length in range(200)]
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder(spark, path)
    for text in [*texts, " " * 1_100_000 + "x"]:
        assert (
            decode_token_ids(encoder.encode(text))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_uses_best_fit_bin_and_closes_fullest(lengths, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        assert bins.place(length)[1] == 20 - space
        if space < 20:
            free_spaces.remove(space)
        free_spaces = sorted(filter(None, [*free_spaces, space - length]))[
            -max_open_bins:
        ]


def test_documents_round_trip_through_packed_sequences(documents):
    rng = random.Random(1)
    texts = [None, "", "a" + " a" * 62, "a" + " a" * 63, random_text(rng, 20_000)]
    texts += [random_text(rng, rng.randint(1, 30)) for _ in range(200)]
    chunks = chunk_documents(documents(enumerate(texts)), capacity=64)
    packed = pack_pieces(chunks, capacity=64, open_bins=8, shard_pieces=400)
    sequences = {
        row[0]: decode_token_ids(row.token_ids)
        for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 64

    unpacked = [[] for _ in texts]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(unpacked[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert unpacked == [[*tokenizer.encode(text or "").ids, 0] for text in texts]
    assert sum(map(len, unpacked)) == sum(map(len, sequences.values()))


def test_repeated_documents_are_encoded_once(spark, documents, monkeypatch):
    encode_calls = spark.sparkContext.accumulator(0)

    class CountingEncoder(TextEncoder):
        def encode(self, text: str) -> bytes:
            encode_calls.add(1)
            return super().encode(text)

    monkeypatch.setattr("signalwatch.llm.packing.TextEncoder", CountingEncoder)
    rows = [(1, "taken twice"), (1, "taken twice"), (1, "same id"), (2, "same id")]
    chunks = chunk_documents(documents(rows).coalesce(1)).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = [(doc_id, [*tokenizer.encode(text).ids, 0]) for doc_id, text in rows]
    assert [(row.doc_id, decode_token_ids(row.token_ids)) for row in chunks] == expected
    assert encode_calls.value == 2


def test_null_ids_and_duplicate_rows_get_distinct_offsets(documents):
    packed = plan_packing(documents([(None, None), (1, ""), (1, "")]))
    expected = [(doc_id, 0, 0, 1, zlib.crc32(bytes(4)), 0) for doc_id in (None, 1, 1)]
    assert_same_rows(
        packed.collect(), [(*row, offset) for offset, row in enumerate(expected)]
    )
    assert plan_packing(documents([])).isEmpty()


@pytest.mark.parametrize("frequent_id", [None, 7])
def test_skewed_id_is_distributed_across_shards(documents, frequent_id):
    rows = [(n if n % 2 else frequent_id, str(n)) for n in range(2000)]
    chunks = documents(rows).withColumns(
        dict.fromkeys(["piece", "length", "draw", "position", "_metadata"], lit(1))
    )
    packed = pack_pieces(chunks, capacity=8, shard_pieces=200)
    placements = packed.select(
        "doc_id", "text", "sequence_id", "offset", spark_partition_id()
    )
    actual = placements.collect()
    assert_same_rows((row[:2] for row in actual), rows)
    assert len({row[2:4] for row in actual}) == len(rows)
    assert max(Counter(row[4] for row in actual).values()) < 300


def test_packing_efficiency_is_high_on_sample_corpus(spark, sample_dir):
    packed = packed_sequences(spark, sample_dir)
    num_tokens, num_sequences = packed.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens / (2048 * num_sequences) > 0.995
