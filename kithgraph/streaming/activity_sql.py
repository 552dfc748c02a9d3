"""DuckDB reference queries for the activity streams' results after all input is processed."""

from kithgraph.sources.dataset_sql import FRIEND_CHANGES, FRIENDSHIPS

REQUEST_ANSWERS = f"""
WITH {FRIENDSHIPS}, candidates AS MATERIALIZED (
    SELECT DISTINCT request_id, user_a, user_b, friend_id
    FROM pair_requests LEFT JOIN friends ON user_id = user_a WHERE user_a <> user_b
)
SELECT request_id, user_a, user_b, count(*) FILTER (c.friend_id = user_b) > 0 AS are_friends,
       count(f.user_id) AS mutual_count
FROM candidates c LEFT JOIN friends f ON f.user_id = user_b AND f.friend_id = c.friend_id
GROUP BY ALL
"""

HOURLY_CHANGES = f"""
WITH {FRIEND_CHANGES}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (change_type = 'add') AS adds,
       count(*) FILTER (change_type = 'remove') AS removes,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM valid_changes GROUP BY ALL
"""

FRIENDING_BURSTS = f"""
WITH {FRIEND_CHANGES}, windows AS (
    SELECT user_id, friend_id,
           to_timestamp((floor(epoch(changed_at) / 900) - unnest(range(4))) * 900) AS window_start
    FROM valid_changes WHERE change_type = 'add'
)
SELECT user_id, window_start, count(DISTINCT friend_id) AS added
FROM windows GROUP BY ALL HAVING added >= 20
"""

REQUEST_SESSIONS = """
WITH asks AS (
    SELECT DISTINCT * FROM pair_requests WHERE user_a IS NOT NULL AND asked_at IS NOT NULL
), breaks AS (
    SELECT *, asked_at > lag(asked_at) OVER (PARTITION BY user_a ORDER BY asked_at)
                         + INTERVAL 30 MINUTE AS is_break
    FROM asks
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_a ORDER BY asked_at) AS session
    FROM breaks
)
SELECT user_a, min(asked_at) AS first_at, max(asked_at) AS last_at, count(*) AS requests,
       count(DISTINCT user_b) AS users_viewed
FROM numbered GROUP BY user_a, session
"""

REQUEST_CONVERSIONS = f"""
WITH {FRIEND_CHANGES}
SELECT DISTINCT request_id, change_id,
       (epoch_us(changed_at) - epoch_us(asked_at)) // 1000000 AS delay_seconds
FROM pair_requests r JOIN valid_changes c
  ON c.user_a = least(r.user_a, r.user_b) AND c.user_b = greatest(r.user_a, r.user_b)
WHERE change_type = 'add' AND changed_at BETWEEN asked_at AND asked_at + INTERVAL 24 HOUR
"""
