"""Encode full texts as token ids."""

import json
import os
from contextlib import suppress

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes text using a ``tokenizers`` file, without adding special tokens.

    The tokenizer is broadcast, so executors do not need the file. Plain byte-level BPE tokenizers
    run through ``tiktoken``, which produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._ranked = spark.sparkContext.broadcast(
            _to_tiktoken_encoding(json.loads(tokenizer.to_str()))
        )

    def encode(self, text: str) -> bytes:
        """Return the token ids packed as little-endian unsigned 32-bit integers."""
        if encoding := self._ranked.value:
            # tiktoken fails on runs of about a million whitespace characters; fall back if so.
            with suppress(ValueError):
                return (
                    encoding.encode_to_numpy(text, allowed_special="all")
                    .astype(TOKEN_ID_DTYPE)
                    .tobytes()
                )
        ids = self._tokenizer.value.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order; return None for any other."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if any(unsupported_options) or tokenizer_type != ("BPE", "ByteLevel", True):
        return None
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if merged_tokens != sorted(set(merged_tokens), key=vocabulary.get):
        return None

    # Printable bytes map to themselves; the rest map, in order, to code points starting at U+0100.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    char_to_byte = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*alphabet, *merged_tokens)
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
