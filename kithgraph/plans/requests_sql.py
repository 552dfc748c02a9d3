"""DuckDB reference queries for the request jobs."""

from kithgraph.plans.reports_sql import ID_LIST
from kithgraph.sources.dataset_sql import (
    FRIEND_CHANGES,
    FRIENDSHIPS,
    LISTED_MUTUAL,
    PROFILES,
    REQUESTED_PAIRS,
)

REQUESTED_MUTUAL = f"""{LISTED_MUTUAL}, {REQUESTED_PAIRS}, requested_candidates AS MATERIALIZED (
    SELECT user_a, user_b, friend_id FROM requested_pairs JOIN entries ON user_id = user_b
), requested_mutual AS (
    SELECT * FROM requested_candidates c
    SEMI JOIN entries e ON e.user_id = c.user_a AND e.friend_id = c.friend_id
)"""

MUTUAL_FRIENDS_FOR_REQUESTS = f"""
WITH {REQUESTED_MUTUAL}
SELECT user_a, user_b, a_lists IS NOT NULL AS are_friends, count(friend_id) AS mutual_count,
       {ID_LIST} AS mutual_friends
FROM requested_pairs
LEFT JOIN listed_pairs USING (user_a, user_b) LEFT JOIN requested_mutual USING (user_a, user_b)
GROUP BY ALL
"""

MUTUAL_FRIEND_DETAILS_FOR_REQUESTS = f"""
WITH {REQUESTED_MUTUAL}, {PROFILES}
SELECT user_a, user_b, friend_id, name, dob_raw
FROM requested_mutual JOIN profiles ON user_id = friend_id
"""

CONNECTION_DEGREES = f"""
WITH {FRIENDSHIPS}, {REQUESTED_PAIRS}, two_steps AS MATERIALIZED (
    SELECT DISTINCT x.user_id AS user_a, y.friend_id AS reached
    FROM friends x JOIN friends y ON y.user_id = x.friend_id
    WHERE x.user_id IN (SELECT user_a FROM requested_pairs)
), last_steps AS MATERIALIZED (
    SELECT user_a, user_b, friend_id AS reached
    FROM requested_pairs JOIN friends ON user_id = user_b
), chains AS (
    SELECT user_a, user_b, 1 AS hops FROM friendships
    UNION ALL SELECT user_a, reached, 2 FROM two_steps
    UNION ALL SELECT user_a, user_b, 3 FROM last_steps SEMI JOIN two_steps USING (user_a, reached)
)
SELECT user_a, user_b, min(hops) AS hops
FROM requested_pairs LEFT JOIN chains USING (user_a, user_b) GROUP BY ALL
"""

MUTUAL_COUNT_AT_REQUEST_TIME = f"""
WITH {FRIENDSHIPS}, {FRIEND_CHANGES}, asks AS (
    SELECT DISTINCT request_id, user_a, user_b, asked_at
    FROM pair_requests WHERE user_a <> user_b AND asked_at IS NOT NULL
), history AS (
    SELECT user_id, friend_id, changed_at, change_id, change_type FROM valid_changes
    UNION ALL SELECT friend_id, user_id, changed_at, change_id, change_type FROM valid_changes
    UNION ALL SELECT user_id, friend_id, NULL, NULL, 'add' FROM friends
), friends_then AS (
    SELECT request_id, user_id, friend_id
    FROM (SELECT request_id, asked_at, unnest([user_a, user_b]) AS user_id FROM asks)
    JOIN history USING (user_id) WHERE changed_at IS NULL OR changed_at <= asked_at
    QUALIFY change_type = 'add' AND row_number() OVER (
        PARTITION BY request_id, user_id, friend_id
        ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), known AS (
    SELECT request_id, friend_id, count(*) AS known_by FROM friends_then GROUP BY ALL
)
SELECT request_id, count(*) FILTER (friend_id = user_b) > 0 AS are_friends,
       count(*) FILTER (known_by = 2) AS mutual_count
FROM asks LEFT JOIN known USING (request_id) GROUP BY request_id
"""
