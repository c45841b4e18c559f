"""Test source mixing against reference budget redistribution and weighted fair queuing."""

import random
from collections import Counter
from itertools import cycle

import pytest

from signalwatch.llm.mixing import plan_mix
from tests.comparison import assert_same_rows

COLUMNS = ("doc_id", "text", "source")


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    share = budget / sum(weights.values())
    capped = {s: 2.0 * sizes[s] for s in weights if share * weights[s] > 2 * sizes[s]}
    if not capped:
        return {source: share * weight for source, weight in weights.items()}
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | redistribute_budget(
        sizes, uncapped_weights, budget - sum(capped.values())
    )


def test_mix_is_fair_queue_prefix_regardless_of_partitioning(documents):
    rng = random.Random(0)
    weights = {"B": 5, "a": 2, "hot": 1, "￮": 5, "😀": 2, None: 1}
    doc_sources = rng.choices(list(weights), [2, 3, 6, 1, 2, 3], k=500)
    rows = [
        (n, "w\t" * rng.randint(0, 40), source) for n, source in enumerate(doc_sources)
    ]
    df = documents(rows, COLUMNS)
    doc_sizes = {n: len(text) // 2 for n, text, _ in rows}
    source_sizes = {
        source: sum(doc_sizes[n] for n in doc_sizes if doc_sources[n] == source)
        for source in weights
    }
    budget = 1.5 * sum(doc_sizes.values())
    targets = redistribute_budget(source_sizes, weights, budget)

    mix = plan_mix(df)
    stream = mix.stream.orderBy("words_before").collect()
    words_by_source = Counter()
    words_by_doc = Counter()
    for entry in stream:
        assert entry.words_before == words_by_source.total()
        words_by_source[entry.document.source] += entry.size
        words_by_doc[entry.document.doc_id] += entry.size
        source = entry.document.source
        assert entry.finish_time == pytest.approx(
            words_by_source[source] / targets[source]
        )
    assert stream == sorted(stream, key=lambda entry: entry.finish_time)
    assert abs(words_by_source.total() - budget) <= 20
    assert all(
        abs(words_by_source[source] - targets[source]) <= 40 for source in weights
    )
    assert all(words_by_doc[n] <= 2 * doc_sizes[n] for n in doc_sizes)

    expected = [
        (n, doc_sizes[n], source_sizes[s], targets[s], words_by_doc[n], s)
        for n, _, s in rows
    ]
    assert_same_rows(plan_mix(df.repartition(7)).words_taken().collect(), expected)


def test_weights_are_assigned_round_robin_across_partitions(documents, block_rows):
    block_rows(20)
    rng = random.Random(1)
    sources = [*sorted(["", "😀", "￮", *(f"site {n}" for n in range(200))]), None]
    sizes = {source: rng.randint(0, 30) ** 2 for source in sources}
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = redistribute_budget(sizes, weights, 1.5 * sum(sizes.values()))
    rows = [
        (n, "w " * sizes[source], source) for n, source in enumerate(reversed(sources))
    ]
    assert_same_rows(
        plan_mix(documents(rows, COLUMNS)).targets.collect(),
        [(source, sizes[source], targets[source]) for source in sources],
    )


def test_handles_edge_case_rows_and_source_without_weight(documents):
    long_text = "w " * 300_000
    rows = [
        (None, "a b", None),
        (1, long_text, "x"),
        (1, long_text, "x"),
        (2, None, "x"),
        (3, "c", "other"),
    ]
    df = documents(rows, COLUMNS)
    mixed_df = plan_mix(df, {None: 1, "x": 1}, budget_share=9).take(df)
    assert_same_rows(
        mixed_df.select(*COLUMNS, "document").collect(),
        [(*row, "extra") for row in rows[:2]] * 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, "", "x")]])
def test_corpus_without_words_produces_empty_mix(documents, rows):
    result = plan_mix(documents(rows, COLUMNS)).words_taken().collect()
    assert result == [(1, 0, 0, 0.0, 0, "x")] * len(rows)
