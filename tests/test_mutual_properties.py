"""Property-based test that all three mutual-friend implementations match set intersection."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.operators import mutual
from kithgraph.operators.network import FriendLists
from kithgraph.operators.pairs import create_pairs_df
from tests.support import frame, to_sorted_rows

USER_IDS = [0, 1, 2, 9, 10, 11, 2**40]
ENTRIES_STRATEGY = st.lists(
    st.tuples(*[st.sampled_from(USER_IDS)] * 2), min_size=12, max_size=60
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(entries=ENTRIES_STRATEGY)
def test_all_implementations_match_set_intersection(spark, entries):
    friends_by_user = {
        user: {friend for src, friend in entries if src == user} for user in USER_IDS
    }

    def get_expected_rows(pairs) -> list[tuple]:
        return sorted(
            (a, b, friend)
            for a, b in pairs
            for friend in friends_by_user[a] & friends_by_user[b]
        )

    entries_df = frame(spark, entries, "user_id bigint, friend_id bigint")
    friend_pairs = {(min(entry), max(entry)) for entry in entries}
    assert to_sorted_rows(
        mutual.ListedNetwork(entries_df).mutual_friends()
    ) == get_expected_rows(friend_pairs)

    pairs = list(combinations(USER_IDS, 2))
    friend_lists = FriendLists.store(entries_df.distinct())
    intersection_df = mutual.intersect_friend_lists(
        friend_lists, create_pairs_df(spark, pairs)
    )
    assert to_sorted_rows(intersection_df) == get_expected_rows(pairs)
    assert to_sorted_rows(
        mutual.find_mutual_friends_for_literal_pairs(friend_lists.entries, pairs)
    ) == get_expected_rows(pairs)
