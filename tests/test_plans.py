"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from kithgraph.operators import oldest
from kithgraph.operators.profiles import join_friend_profiles, measure_size_bytes
from kithgraph.plans import demographics, stages, ties
from kithgraph.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_profiles_are_broadcast_only_within_size_threshold(large, odd_data, plan_of):
    entries_df = Dataset(large, odd_data).entries()
    profiles_df = Dataset(large, odd_data).profiles()
    size_bytes = measure_size_bytes(
        profiles_df.select("user_id", "line_no", "name", "dob_raw")
    )
    assert "BroadcastHashJoin" in plan_of(
        join_friend_profiles(entries_df, profiles_df, size_bytes)
    )
    fallback_plan = plan_of(
        join_friend_profiles(entries_df, profiles_df, size_bytes - 1)
    )
    assert "SortMergeJoin" in fallback_plan and "Broadcast" not in fallback_plan


def test_broadcast_join_respects_session_threshold(large, odd_data, plan_of):
    assert "Broadcast" not in plan_of(stages.friend_profiles_broadcast(large, odd_data))


def test_top_users_avoid_global_sort_and_address_shuffle(large, odd_data, plan_of):
    ages_df = large.range(100).selectExpr("id AS user_id", "int(id) AS max_friend_age")
    plan = plan_of(oldest.top_users(ages_df, Dataset(large, odd_data).profiles(), 10))
    assert "TakeOrderedAndProject" in plan and "partitioning" not in plan


def test_user_filter_is_applied_before_explode(spark, odd_data, plan_of):
    plan = plan_of(stages.friends_of(spark, odd_data, user=28056))
    assert plan.index("Generate explode") < plan.index("= 28056")


def test_edge_table_scan_prunes_unused_columns(spark, odd_data, plan_of):
    plan = plan_of(Dataset(spark, odd_data).friendships())
    assert "ReadSchema: struct<user_id:bigint,friend_id:bigint>" in plan


@pytest.mark.parametrize(
    "job", [ties.closest_friends, demographics.state_top_users_by_oldest_friend]
)
def test_window_group_limit_is_applied_before_shuffle(large, odd_data, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(large, odd_data)))


@pytest.mark.parametrize(
    "job",
    [
        demographics.oldest_friend_ranking,
        ties.tie_strength,
        stages.intersect_friend_lists,
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(
    large, odd_data, plan_of, job
):
    plan = plan_of(job(large, odd_data))
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_sort_stages_return_globally_ordered_rows(large, odd_data):
    pairs = stages.sort_by_key(large, odd_data).collect()
    users = stages.sort_by_friend_age(large, odd_data).collect()
    assert pairs == sorted(pairs)
    assert users == sorted(users, key=lambda row: (-row.max_friend_age, row.user_id))
