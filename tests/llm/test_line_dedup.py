"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import array, col, floor, lit, spark_partition_id

from signalwatch.llm.line_dedup import _find_shared_buckets, deduplicate_lines
from signalwatch.llm.minhash import ShingleSimilarity
from signalwatch.llm.minhash_arrow import ArrowShingleSimilarity
from signalwatch.llm.queries import deduplicated_lines
from signalwatch.sources.tables import table_path
from signalwatch.tuning import briefly_set
from tests.comparison import assert_same_rows
from tests.llm.texts import replace_random_words, reference_cluster_indices, random_text

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


@pytest.fixture(params=[ShingleSimilarity, ArrowShingleSimilarity])
def similarity(request) -> ShingleSimilarity:
    return request.param()


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_keeps_one_line_per_connected_component(documents, similarity):
    rng = random.Random(0)
    lines = [random_text(rng, rng.randint(1, 60)) for _ in range(150)]
    for original in (random_text(rng, 60) for _ in range(4)):
        lines += [
            replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(50)
        ]
    for _ in range(15):
        lines.append(replace_random_words(rng, lines[-1], 2))
    lines += ["Home | About"] * 100
    rng.shuffle(lines)
    roots = reference_cluster_indices(
        list(map(shingles, lines)), lambda a, b: jaccard(a, b) >= 0.8
    )

    rows, expected = [], []
    for start in range(0, len(lines), 5):
        retained_lines = [
            lines[index] for index in range(start, start + 5) if roots[index] == index
        ]
        rows.append((start, "\n".join(lines[start : start + 5])))
        expected.append((start, "\n".join(retained_lines), 5, 5 - len(retained_lines)))
    result = deduplicate_lines(documents(rows), similarity, tile_lines=4)
    assert_same_rows(result.select(*RESULT_COLUMNS).collect(), expected)


def test_handles_edge_case_rows_and_similarity_at_threshold(documents, similarity):
    long_text = random_text(random.Random(1), 20_000)
    emojis = "".join(map(chr, range(0x1F600, 0x1F600 + 57)))
    expected_by_row = {
        (None, "first"): ("first", 1, 0),
        (1, None): (None, 1, 0),
        (2, ""): ("", 1, 0),
        (3, "a\n\n \t\n  a\r\nA\nfirst"): ("a\n\n \t\nA", 6, 2),
        (4, long_text): (long_text, 1, 0),
        (5, f"{long_text} and more"): ("", 1, 1),
        (6, f"{emojis}\n{emojis[:47]}\n{emojis[11:]}"): (
            f"{emojis}\n{emojis[11:]}",
            3,
            1,
        ),
        (7, "same id"): ("same id", 1, 0),
        (7, "other text\na"): ("other text", 2, 1),
    }
    rows = [*expected_by_row, (7, "other text\na")]
    result = deduplicate_lines(documents(rows), similarity)
    assert_same_rows(
        result.select(*RESULT_COLUMNS, "node", "`dotted.name`").collect(),
        [(row[0], *expected_by_row[row], "extra", "extra") for row in rows],
    )


def test_query_runs_without_python_workers(spark, documents, tmp_path, monkeypatch):
    line = random_text(random.Random(3), 60)
    documents([(1, line), (2, f"{line}!\nnew")]).write.parquet(
        table_path(tmp_path, "documents")
    )
    monkeypatch.setattr(spark.sparkContext, "pythonExec", str(tmp_path / "no-python"))
    result = deduplicated_lines(spark, str(tmp_path))
    assert_same_rows(result.collect(), [(1, line, 1, 0), (2, "new", 2, 1)])


def test_empty_input_returns_no_rows(documents, similarity):
    assert deduplicate_lines(documents([]), similarity).isEmpty()


def test_bucket_sizing_uses_one_shuffle_and_spreads_skewed_bucket(spark):
    node = col("id")
    buckets = array(lit(-1), floor(node / 3), node + 10_000)
    lines = spark.range(3_072).select(node.alias("node"), buckets.alias("buckets"))
    members = _find_shared_buckets(lines, 8).withColumn("task", spark_partition_id())
    with briefly_set(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = members._jdf.queryExecution().executedPlan().toString()
        rows = members.collect()
    expected = [row for n in range(3_072) for row in ((-1, n, 3_072), (n // 3, n, 3))]
    assert_same_rows([row[:3] for row in rows], expected)
    assert plan.count("Exchange hashpartitioning") == 1
    assert len({row.task for row in rows if row.bucket == -1}) == 8


def test_distinct_shingles_are_counted_only_for_repetitive_lines(documents):
    line = random_text(random.Random(4), 100)
    partial_repeat = line + line[:20]
    full_repeat = line * 3
    df = documents(
        [(None, partial_repeat), (1, full_repeat), (1, full_repeat), (2, "short")]
    )
    counts = ShingleSimilarity().bitmaps(df, "doc_id", "text").select("doc_id", "count")
    assert len(shingles(partial_repeat)) < len(partial_repeat) - 7
    assert_same_rows(
        counts.collect(),
        [(None, len(partial_repeat) - 7), (1, len(shingles(full_repeat))), (2, 1)],
    )


@pytest.mark.parametrize("length", [32, 107, 1007])
def test_lsh_recall_is_high_at_similarity_threshold(documents, similarity, length):
    rng, rows = random.Random(2), []
    for pair in range(1000):
        line = random_text(rng, length)[:length]
        rows += [(2 * pair, line), (2 * pair + 1, line[(length - 7) // 5 :])]
    buckets = dict(similarity.buckets(documents(rows), "doc_id", "text").collect())
    shares_bucket = [
        bool({*buckets[n]} & {*buckets[n + 1]}) for n in range(len(rows) - 1)
    ]
    assert sum(shares_bucket[::2]) >= 980
    assert not any(shares_bucket[1::2])
