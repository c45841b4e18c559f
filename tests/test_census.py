"""Test that the waiting room census stays correct when split across partitions."""

from pyspark.sql.functions import spark_partition_id

from signalwatch.plans.emergency.census import compute_hourly_census
from signalwatch.plans.emergency.scoring import read_visits
from signalwatch.plans.emergency.sql import WAITING_ROOM_CENSUS
from tests.comparison import assert_matches_sql


def test_partition_count_scales_with_visits_without_changing_census(spark, sample_dir):
    visits_df = read_visits(spark, sample_dir)
    census_df = compute_hourly_census(visits_df, task_visits=1_000)
    assert (
        census_df.select(spark_partition_id()).distinct().count()
        >= visits_df.count() // 1_000
    )
    assert_matches_sql(census_df, WAITING_ROOM_CENSUS, sample_dir)
