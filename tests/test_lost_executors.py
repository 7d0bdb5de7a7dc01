"""Test that results are unchanged when part of each shuffle's output is lost and recomputed."""

import pytest

from linkfield.plans import discover_queries
from tests.tables import collect_sorted_rows


def delete_one_map_output_per_shuffle(spark) -> int:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    num_removed = 0
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        if num_available := status.numAvailableMapOutputs():
            status.removeMapOutput(0, shuffle_server_id)
            num_removed += num_available - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return num_removed


@pytest.mark.parametrize(
    "name", ["follower_pages", "follower_ranking_job", "triangle_list"]
)
def test_salting_and_row_numbering_are_deterministic_after_shuffle_loss(
    spark, odd_dir, as_if_large, name
):
    result_df = discover_queries()[name](spark, odd_dir)
    expected = collect_sorted_rows(result_df)
    assert delete_one_map_output_per_shuffle(spark) > 0
    assert collect_sorted_rows(result_df) == expected
