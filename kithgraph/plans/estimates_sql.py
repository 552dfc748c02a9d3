"""DuckDB SQL reference queries for the estimation jobs whose results are exact."""

from kithgraph.plans.demographics_sql import ENTRIES_WITH_AGE

FRIEND_AGE_QUANTILES = f"""
WITH {ENTRIES_WITH_AGE}, sorted AS (
    SELECT state, count(*) AS entries, list(friend_age ORDER BY friend_age) AS ages
    FROM aged_entries JOIN current_profiles USING (user_id) WHERE state IS NOT NULL GROUP BY ALL
)
SELECT state, entries, ages[(entries + 9) // 10] AS p10, ages[(entries + 1) // 2] AS p50,
       ages[(9 * entries + 9) // 10] AS p90
FROM sorted
"""

MOST_REQUESTED_USERS = """
SELECT user_b AS user_id, count(DISTINCT request_id) AS requests
FROM pair_requests WHERE user_b IS NOT NULL GROUP BY user_b
QUALIFY requests * 500 >= sum(requests) OVER ()
"""
