"""Check that partitioned series return the same rows after lost shuffle output is recomputed."""

import pytest

from signalwatch.catalog import discover_jobs
from signalwatch.sources.tables import read_table, table_path
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def scattered_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Write the edge-case tables as multiple files so each shuffle has multiple map tasks."""
    data_dir = str(tmp_path_factory.mktemp("scattered"))
    for table in ("ed_visits", "system_metrics"):
        read_table(spark, odd_dir, table).repartition(4).write.parquet(
            table_path(data_dir, table)
        )
    return data_dir


def drop_half_of_shuffle_output(spark) -> int:
    """Simulate executor loss by unregistering half the map outputs. Return the number removed."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    removed_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for index, map_status in list(enumerate(shuffle.mapStatuses()))[::2]:
            if map_status is not None:
                shuffle.removeMapOutput(index, map_status.location())
                removed_count += 1
    tracker.incrementEpoch()
    return removed_count


@pytest.mark.parametrize(
    "name", ["scored_visits", "tiered_alert_spans", "latency_cusum"]
)
def test_shuffle_recomputation_is_deterministic(spark, scattered_dir, block_rows, name):
    block_rows(150)
    result = discover_jobs()[name](spark, scattered_dir)
    expected = result.collect()
    assert drop_half_of_shuffle_output(spark) > 0
    assert_same_rows(result.collect(), expected)
