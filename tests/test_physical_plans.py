"""Check the physical plan properties that determine whether a job scales."""

import re
from itertools import pairwise

import pytest

from signalwatch.catalog import discover_jobs
from signalwatch.operators.rolling import get_latest_rows
from signalwatch.plans.emergency.scoring import HOSPITAL_KEY, VISIT_ORDER, read_visits

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that runs a job and returns the lines of its final physical plan."""

    def get_final_plan(name: str) -> list[str]:
        result = JOBS[name](spark, sample_dir)
        result.collect()
        result.explain()
        return (
            capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0].splitlines()
        )

    return get_final_plan


def filter_lines(lines: list[str], pattern: str) -> list[str]:
    return [line for line in lines if re.search(pattern, line)]


@pytest.mark.parametrize(
    "name", ["scored_visits", "alert_spans", "alert_timeline", "smoothed_wait"]
)
def test_global_series_shuffles_once_and_only_block_aggregates_use_single_partition(
    plan, name
):
    lines = plan(name)
    assert len(filter_lines(lines, r"- Exchange shufflepartitionidpassthrough")) == 1
    assert not filter_lines(lines, "Python|CartesianProduct|NestedLoop")
    for line, child_line in pairwise(line for line in lines if " Project " not in line):
        if "- Exchange SinglePartition" in line:
            assert re.search(r"Aggregate\(keys?=\[_block", child_line)


def test_moving_average_uses_two_sorts_after_shuffle(plan):
    lines = plan("smoothed_wait")
    (shuffle,) = filter_lines(lines, r"- Exchange shufflepartitionidpassthrough")
    assert len(filter_lines(lines[: lines.index(shuffle)], "- .*Sort ")) == 2


def test_series_deduplication_adds_no_shuffle(plan):
    assert len(filter_lines(plan("service_rolling_signals"), "- Exchange")) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert not filter_lines(
        plan("hospital_assessment"), "visit_note|patient_id|recorded_at"
    )
    (scan,) = filter_lines(plan("threshold_sweep"), "FileScan")
    assert "GreaterThan(requests,0)" in scan
    assert "instance_name" not in scan


def test_limit_lookup_uses_broadcast_hash_join(plan):
    lines = plan("service_limit_breaches")
    assert filter_lines(lines, "BroadcastHashJoin")
    assert not filter_lines(lines, "SortMergeJoin|NestedLoop")


@pytest.mark.parametrize("keys", [(), HOSPITAL_KEY])
def test_latest_rows_avoids_single_task_shuffle_for_large_limit(
    spark, sample_dir, capsys, keys
):
    get_latest_rows(read_visits(spark, sample_dir), VISIT_ORDER, keys, 5_000).explain()
    *_, first_shuffle = filter_lines(capsys.readouterr().out.splitlines(), "- Exchange")
    assert "_task" in first_shuffle
