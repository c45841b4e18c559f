"""Test that operators return the same rows when lost shuffle output is recomputed."""

import random
from collections.abc import Iterator

import pytest

from signalwatch.llm.exact_dedup import find_exact_copies
from signalwatch.llm.line_dedup import deduplicate_lines
from signalwatch.llm.mixing import plan_mix
from signalwatch.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from signalwatch.llm.simhash import drop_near_copies
from signalwatch.llm.staging import materialize
from tests.comparison import assert_same_rows
from tests.llm.texts import random_text
from tests.test_lost_executors import drop_half_of_shuffle_output


@pytest.fixture
def shuffled_joins(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that small tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def mixed(table):
    return plan_mix(table).take(table)


def sequences(table):
    chunks = chunk_documents(table, capacity=16)
    return assemble_sequences(pack_pieces(chunks, capacity=16, shard_pieces=200))


@pytest.mark.parametrize(
    "operator",
    [find_exact_copies, deduplicate_lines, drop_near_copies, mixed, sequences],
)
def test_shuffle_recomputation_is_deterministic(
    spark, documents, shuffled_joins, operator
):
    rng = random.Random(0)
    lines = [random_text(rng, 8) for _ in range(20)]
    rows = [
        (
            n % 50 if n % 3 else None,
            "\n".join(rng.choices(lines, k=2)),
            rng.choice("abc"),
        )
        for n in range(200)
    ]
    result = operator(
        materialize(documents(rows, ("doc_id", "text", "source")).repartition(4))
    )
    expected = result.collect()
    assert drop_half_of_shuffle_output(spark) > 0
    assert_same_rows(result.collect(), expected)
