"""DuckDB reference queries for the friendship streams' results after all input is processed."""

from kithgraph.sources.dataset_sql import (
    ENTRIES,
    FRIEND_CHANGES,
    FRIENDSHIPS,
    LINKED_MUTUAL,
    PROFILES,
)

DISTINCT_ENTRIES = f"WITH {ENTRIES} SELECT user_id, friend_id FROM entries"

FRIENDSHIP_STATES = f"""
WITH {FRIEND_CHANGES}
SELECT user_a, user_b, change_type = 'add' AS are_friends, change_id, changed_at
FROM winning_changes
"""

MUTUAL_COUNTS = f"""
WITH {LINKED_MUTUAL}
SELECT user_a, user_b, count(*) AS mutual_count FROM linked_mutual GROUP BY ALL
"""

OLDEST_FRIENDS = f"""
WITH {FRIENDSHIPS}, {PROFILES}
SELECT f.user_id, age AS max_friend_age, friend_id
FROM friends f JOIN profiles p ON p.user_id = friend_id WHERE age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.user_id ORDER BY age DESC, friend_id) = 1
"""
