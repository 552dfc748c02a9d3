"""DuckDB reference queries for the table maintenance jobs."""

from kithgraph.plans.defaults import HISTORICAL_DATE, TOP_COUNT
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.dataset_sql import (
    ENTRIES,
    FRIEND_CHANGES,
    LINKED_MUTUAL,
    PROFILES,
)

_PROFILE_EVENTS = f"""{PROFILES}, events AS (
    SELECT user_id, name, street, city, state, dob_raw, NULL::TIMESTAMPTZ AS changed_at,
           NULL::BIGINT AS change_id, 'upsert' AS change_type
    FROM current_profiles
    UNION SELECT user_id, nullif(name, ''), nullif(street, ''), nullif(city, ''),
                 nullif(state, ''), nullif(dob_raw, ''), changed_at, change_id, change_type
    FROM profile_changes
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
)"""

MERGED_ENTRIES = f"""
WITH {ENTRIES}, {FRIEND_CHANGES}, changed AS (
    SELECT user_id, friend_id, changed_at, change_type FROM winning_changes
    UNION ALL SELECT friend_id, user_id, changed_at, change_type FROM winning_changes
)
SELECT user_id, friend_id, changed_at FROM changed WHERE change_type = 'add'
UNION ALL SELECT user_id, friend_id, NULL FROM entries ANTI JOIN changed USING (user_id, friend_id)
"""

MERGED_PROFILES = f"""
WITH {_PROFILE_EVENTS}
SELECT user_id, name, street, city, state, dob_raw, changed_at FROM events
QUALIFY change_type = 'upsert' AND row_number() OVER (
    PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
"""

ADDRESS_HISTORY = f"""
WITH {_PROFILE_EVENTS}, instants AS (
    SELECT *, if(change_type = 'upsert', to_json([street, city, state])::VARCHAR, 'none') AS address
    FROM events
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
), moves AS (
    SELECT * FROM instants QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *,
           lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM moves
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)::INT AS version_no,
       street, city, state, changed_at AS valid_from, valid_to
FROM periods WHERE change_type = 'upsert'
"""

CHANGED_MUTUAL_COUNTS = f"""
WITH {LINKED_MUTUAL}, {FRIEND_CHANGES}, old_counts AS (
    SELECT user_a, user_b, count(friend_id) AS old_count
    FROM friendships LEFT JOIN linked_mutual USING (user_a, user_b) GROUP BY ALL
), later AS MATERIALIZED (
    (FROM friendships EXCEPT SELECT user_a, user_b FROM winning_changes)
    UNION SELECT user_a, user_b FROM winning_changes WHERE change_type = 'add'
), later_friends(user_id, friend_id) AS (
    FROM later UNION ALL SELECT user_b, user_a FROM later
), later_candidates AS MATERIALIZED (
    SELECT user_a, user_b, friend_id FROM later JOIN later_friends ON user_id = user_b
), new_counts AS (
    SELECT user_a, user_b, count(f.user_id) AS new_count FROM later_candidates c
    LEFT JOIN later_friends f ON f.user_id = user_a AND f.friend_id = c.friend_id GROUP BY ALL
)
SELECT * FROM old_counts FULL JOIN new_counts USING (user_a, user_b)
WHERE old_count IS DISTINCT FROM new_count
"""

ERASURES = f"""
WITH {_PROFILE_EVENTS}, erased AS (
    SELECT user_id FROM events QUALIFY change_type = 'delete' AND row_number() OVER (
        PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), texts (source, tokens) AS (
    SELECT 'adjacency_lines', string_split(replace(line, chr(9), ','), ',') FROM adjacency_lines
    UNION ALL SELECT 'profile_lines', [split_part(line, ',', 1)] FROM profile_lines
), named (source, ids) AS (
    SELECT source,
        [TRY_CAST(t AS BIGINT) FOR t IN tokens IF regexp_full_match(t, '[0-9]{{1,18}}')]
    FROM texts
    UNION ALL SELECT 'friend_links', [user_id, friend_id] FROM friend_links
    UNION ALL SELECT 'pair_requests', [user_a, user_b] FROM pair_requests
    UNION ALL SELECT 'friend_changes', [user_id, friend_id] FROM friend_changes
    UNION ALL SELECT 'profile_changes', [user_id] FROM profile_changes
), mentions AS (SELECT source, unnest(list_distinct(ids)) AS user_id, 1 AS mention FROM named)
SELECT user_id, source, count(mention) AS rows_affected
FROM (SELECT user_id, unnest({list(SCHEMAS)}) AS source FROM erased)
LEFT JOIN mentions USING (user_id, source) GROUP BY ALL
"""

_CUTOFF_FILTER = f"make_timestamp(epoch_us(changed_at))::DATE <= '{HISTORICAL_DATE}'"

TOP_USERS_ON_DAY = f"""
WITH friend_changes AS (FROM friend_changes WHERE {_CUTOFF_FILTER}),
profile_changes AS (FROM profile_changes WHERE {_CUTOFF_FILTER}),
people AS (
    SELECT *, CASE WHEN regexp_full_match(dob_raw, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                   THEN try_strptime(dob_raw, '%m/%d/%Y') END AS born
    FROM ({MERGED_PROFILES})
), top_users AS (
    SELECT e.user_id,
           max({HISTORICAL_DATE.year} - year(born)
               - (strftime(born, '%m%d') > '{HISTORICAL_DATE:%m%d}')::INT)::INT AS max_friend_age
    FROM ({MERGED_ENTRIES}) e JOIN people p ON p.user_id = friend_id WHERE year(born) > 0
    GROUP BY ALL ORDER BY max_friend_age DESC, e.user_id LIMIT {TOP_COUNT}
)
SELECT user_id, street, city, state, max_friend_age FROM top_users JOIN people USING (user_id)
"""
