"""Shared DuckDB CTEs that mirror the input readers.

Each `*_sql` module holds reference queries for the corresponding jobs, written for clarity rather
than scale. The tests run these queries over views named after the inputs and compare the results.
"""

from kithgraph.plans.defaults import SNAPSHOT_DATE

ENTRIES = """
list_fields AS (
    SELECT line_no, line, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM adjacency_lines
), good_lines AS (
    SELECT line_no, line, TRY_CAST(f[1] AS BIGINT) AS user_id, string_split(f[2], ',') AS tokens
    FROM list_fields WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]{1,18}')
), tokens AS (
    SELECT user_id, unnest(tokens) AS token FROM good_lines
), listings AS (
    SELECT user_id, TRY_CAST(token AS BIGINT) AS friend_id
    FROM tokens WHERE regexp_full_match(token, '[0-9]{1,18}')
), entries AS MATERIALIZED (
    SELECT DISTINCT * FROM listings
), list_sizes AS (
    SELECT user_id, count(*) AS list_size FROM entries GROUP BY ALL
)"""

LISTED_MUTUAL = f"""{ENTRIES}, listed_pairs AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           bool_or(user_id <= friend_id) AS a_lists, bool_or(user_id >= friend_id) AS b_lists
    FROM entries GROUP BY ALL
), listed_candidates AS MATERIALIZED (
    SELECT user_a, user_b, friend_id FROM listed_pairs JOIN entries ON user_id = user_b
), listed_mutual AS (
    SELECT * FROM listed_candidates c
    SEMI JOIN entries e ON e.user_id = c.user_a AND e.friend_id = c.friend_id
)"""

PROFILES = f"""
profile_fields AS (
    SELECT line_no, string_split(line, ',') AS f, string_split(f[10], '/') AS d
    FROM profile_lines WHERE regexp_full_match(split_part(line, ',', 1), '[0-9]{{1,18}}')
), profiles AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, len(f) AS field_count,
           nullif(f[2], '') AS name, nullif(f[4], '') AS street, nullif(f[5], '') AS city,
           nullif(f[6], '') AS state, nullif(f[10], '') AS dob_raw,
           CASE WHEN regexp_full_match(f[10], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 AND d[3] <> '0000'
                THEN TRY_CAST(d[3] || '-' || d[1] || '-' || d[2] AS DATE) END AS birth_date,
           CAST({SNAPSHOT_DATE.year} - year(birth_date)
                - (strftime(birth_date, '%m%d') > '{SNAPSHOT_DATE:%m%d}')::INT AS INT) AS age
    FROM profile_fields
), current_profiles AS (
    SELECT * FROM profiles QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
)"""

FRIENDSHIPS = """
friendships AS MATERIALIZED (
    SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
    FROM friend_links WHERE user_id <> friend_id
), friends AS MATERIALIZED (
    SELECT user_a AS user_id, user_b AS friend_id FROM friendships
    UNION ALL SELECT user_b, user_a FROM friendships
), friend_counts AS (
    SELECT user_id, count(*) AS friend_count FROM friends GROUP BY ALL
)"""

LINKED_MUTUAL = f"""{FRIENDSHIPS}, linked_candidates AS MATERIALIZED (
    SELECT user_a, user_b, friend_id FROM friendships JOIN friends ON user_id = user_b
), linked_mutual AS (
    SELECT * FROM linked_candidates c
    SEMI JOIN friends f ON f.user_id = c.user_a AND f.friend_id = c.friend_id
)"""

REQUESTED_PAIRS = """
requested_pairs AS (
    SELECT DISTINCT least(r.user_a, r.user_b) AS user_a, greatest(r.user_a, r.user_b) AS user_b
    FROM pair_requests r WHERE r.user_a <> r.user_b
)"""

FRIEND_CHANGES = """
valid_changes AS (
    SELECT DISTINCT *, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
    FROM friend_changes
    WHERE user_id <> friend_id AND changed_at IS NOT NULL AND change_type IN ('add', 'remove')
), winning_changes AS (
    SELECT * FROM valid_changes QUALIFY row_number() OVER (
        PARTITION BY user_a, user_b ORDER BY changed_at DESC, change_id DESC) = 1
)"""
