"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
import random
from collections import Counter

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from signalwatch.llm import sql
from signalwatch.llm.exact_dedup import find_exact_copies
from signalwatch.llm.patricia import PatriciaTrie
from signalwatch.llm.queries import exact_copies
from signalwatch.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.texts import random_text


@given(st.lists(st.text("ab\0", max_size=6).map(str.encode)))
def test_trie_deduplicates_strings_and_keeps_min_id(strings):
    trie = PatriciaTrie()
    for index, string in reversed(list(enumerate(strings))):
        trie.insert(string, index)
    expected = [
        (string, strings.index(string), n) for string, n in Counter(strings).items()
    ]
    assert sorted(trie.entries()) == sorted(expected)
    assert trie.strings == len(expected)


@pytest.mark.parametrize(
    ("keep", "trie_bytes"), [("smallest", 2**26), ("largest", 8_000)]
)
def test_canonical_ids_are_independent_of_spill_threshold(documents, keep, trie_bytes):
    rng = random.Random(0)
    long_text = "x" * 50_000
    texts = [None, "", " ", "a", "A", "a ", "é", "é", long_text, f"{long_text}y"]
    texts += [f"Same start. {random_text(rng, 20)}" for _ in range(60)]
    rows = list(
        enumerate([*texts, *rng.choices(texts, k=100), *["hot"] * 100], start=-50)
    )
    rows += [(2**63 - 1, "hot"), (-(2**63), "hot")]

    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = min(group_ids) if keep == "smallest" else max(group_ids)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest)
        )
    assert_same_rows(
        find_exact_copies(documents(rows), keep, trie_bytes).collect(), expected
    )


def test_handles_null_ids_and_duplicate_rows(documents):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b")]
    assert_same_rows(
        find_exact_copies(documents(rows)).drop("text_sha256").collect(),
        [(None, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True), (None, None, 1, True)],
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_copies(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    table = duckdb.read_parquet(table_path(sample_dir, "documents"))
    expected = table.query("documents", sql.EXACT_DUPLICATES_SQL)
    result = exact_copies(spark, sample_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())
