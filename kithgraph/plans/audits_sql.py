"""DuckDB SQL reference queries for the audit jobs."""

from kithgraph.plans.defaults import SNAPSHOT_DATE, TOP_COUNT, DEFAULT_PAIRS
from kithgraph.sources.dataset_sql import ENTRIES, FRIENDSHIPS, LISTED_MUTUAL, PROFILES

FRIEND_LIST_DEFECTS = f"""
WITH {ENTRIES}
SELECT 'lines' AS check_name, count(*) AS found FROM adjacency_lines
UNION ALL SELECT 'bad_shape', count(*) FROM list_fields WHERE len(f) <> 2
UNION ALL SELECT 'bad_user', count(*) - (SELECT count(*) FROM good_lines)
          FROM list_fields WHERE len(f) = 2
UNION ALL SELECT 'bad_token', count(*) - (SELECT count(*) FROM listings) FROM tokens
UNION ALL SELECT 'repeated_entry', count(*) - (SELECT count(*) FROM entries) FROM listings
UNION ALL SELECT 'split_user', count(*)
          FROM (SELECT user_id FROM good_lines GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'self_listed', count(*) FROM entries WHERE user_id = friend_id
UNION ALL SELECT 'one_sided', count(*)
          FROM (FROM entries EXCEPT SELECT friend_id, user_id FROM entries)
"""

PROFILE_DEFECTS = f"""
WITH {PROFILES}, versions AS (
    SELECT DISTINCT user_id, name, street, city, state, dob_raw FROM profiles
)
SELECT 'lines' AS check_name, count(*) AS found FROM profile_lines
UNION ALL SELECT 'bad_id', count(*) - (SELECT count(*) FROM profiles) FROM profile_lines
UNION ALL SELECT 'short', count(*) FROM profiles WHERE field_count < 10
UNION ALL SELECT 'long', count(*) FROM profiles WHERE field_count > 10
UNION ALL SELECT 'no_birth_date', count(*) FROM profiles WHERE dob_raw IS NULL
UNION ALL SELECT 'bad_birth_date', count(dob_raw) - count(birth_date) FROM profiles
UNION ALL SELECT 'future_birth_date', count(*) FROM profiles WHERE birth_date > '{SNAPSHOT_DATE}'
UNION ALL SELECT 'repeated_user', count(*)
          FROM (SELECT user_id FROM profiles GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'conflicting_user', count(*)
          FROM (SELECT user_id FROM versions GROUP BY ALL HAVING count(*) > 1)
"""

UNMATCHED_USERS = f"""
WITH {ENTRIES}, {PROFILES}, counts AS (
    SELECT user_id, coalesce(s.list_size, 0) AS list_size, coalesce(l.n, 0) AS listed_by,
           coalesce(p.n, 0) AS profile_count
    FROM list_sizes s
    FULL JOIN (SELECT friend_id AS user_id, count(*) AS n FROM entries GROUP BY 1) l USING (user_id)
    FULL JOIN (SELECT user_id, count(*) AS n FROM profiles GROUP BY 1) p USING (user_id)
)
SELECT * FROM counts WHERE list_size = 0 OR listed_by = 0 OR profile_count <> 1
"""

FRIENDSHIP_MISMATCHES = f"""
WITH {LISTED_MUTUAL}, {FRIENDSHIPS}, listed AS (
    SELECT user_a, user_b FROM listed_pairs WHERE user_a < user_b
)
SELECT *, 'lists' AS found_in FROM (FROM listed EXCEPT FROM friendships)
UNION ALL SELECT *, 'links' FROM (FROM friendships EXCEPT FROM listed)
"""

LEGACY_MUTUAL_COUNTS = f"""
WITH {LISTED_MUTUAL}, counted AS (
    SELECT user_a AS a, user_b AS b, a_lists, a_lists <> b_lists AS one_sided,
           count(friend_id) AS mutual_count
    FROM listed_pairs LEFT JOIN listed_mutual USING (user_a, user_b) GROUP BY ALL
)
SELECT least(a::VARCHAR, b::VARCHAR)::BIGINT AS user_a,
       greatest(a::VARCHAR, b::VARCHAR)::BIGINT AS user_b,
       one_sided, mutual_count, if(one_sided, list_size, mutual_count) AS legacy_count
FROM counted JOIN list_sizes ON user_id = if(a_lists, a, b)
"""

LEGACY_REPORT_DIFFERENCES = f"""
WITH {ENTRIES}, {PROFILES}, counts AS (
    SELECT *, least(user_a, user_b) AS a, greatest(user_a, user_b) AS b
    FROM ({LEGACY_MUTUAL_COUNTS})
), wanted (x, y) AS (VALUES {", ".join(map(str, DEFAULT_PAIRS))}),
oldest AS (
    SELECT months_late, e.user_id, max({SNAPSHOT_DATE.year} - year(birth_date) - (
        (month(birth_date), day(birth_date))
        > ({SNAPSHOT_DATE.month} - months_late, {SNAPSHOT_DATE.day})
    )::INT) AS age
    FROM entries e JOIN profiles p ON p.user_id = friend_id, (VALUES (0), (1)) rules (months_late)
    WHERE birth_date IS NOT NULL GROUP BY ALL
), top_users AS (
    FROM oldest
    QUALIFY row_number() OVER (PARTITION BY months_late ORDER BY age DESC, user_id) <= {TOP_COUNT}
), versions (report, user_a, user_b, old_value, new_value, turned) AS (
    SELECT 'mutual_friends_all', a, b, nullif(legacy_count, 0), nullif(mutual_count, 0),
        user_a > user_b
    FROM counts
    UNION ALL SELECT 'mutual_friends_for_pairs', a, b,
        if(EXISTS (FROM wanted WHERE x = user_a AND y = user_b), legacy_count, NULL),
        if(EXISTS (FROM wanted WHERE least(x, y) = a AND greatest(x, y) = b), mutual_count, NULL),
        user_a > user_b
    FROM counts
    UNION ALL SELECT 'top_users_by_oldest_friend', user_id, NULL,
        max(age) FILTER (months_late = 1), max(age) FILTER (months_late = 0), false
    FROM top_users SEMI JOIN profiles USING (user_id) GROUP BY user_id
)
SELECT * EXCLUDE (turned), turned AND old_value IS NOT NULL AS swapped
FROM versions WHERE swapped OR old_value IS DISTINCT FROM new_value
"""

_FOLD_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

DUPLICATE_ACCOUNTS = f"""
WITH {ENTRIES}, {PROFILES}, people AS (
    SELECT user_id, birth_date, coalesce(list_size, 0) AS list_size,
           nullif(translate(trim(name, ' '), {_FOLD_CASE}), '') AS name,
           nullif(translate(trim(city, ' '), {_FOLD_CASE}), '') AS city
    FROM current_profiles LEFT JOIN list_sizes USING (user_id)
), alike AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.list_size + b.list_size AS listed, (
        SELECT count(*) FROM entries x JOIN entries y USING (friend_id)
        WHERE x.user_id = a.user_id AND y.user_id = b.user_id) AS mutual_count
    FROM people a JOIN people b USING (name, city, birth_date) WHERE a.user_id < b.user_id
)
SELECT user_a, user_b, mutual_count,
       if(listed = 0, 0, mutual_count / (listed - mutual_count)) AS similarity
FROM alike
"""
