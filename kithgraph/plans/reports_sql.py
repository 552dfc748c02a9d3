"""DuckDB reference queries for the report jobs."""

from kithgraph.plans.defaults import (
    POST_CHANGES_DATE,
    TOP_COUNT,
    USER_A,
    USER_B,
    DEFAULT_PAIRS,
)
from kithgraph.plans.upkeep_sql import MERGED_ENTRIES, MERGED_PROFILES
from kithgraph.sources.dataset_sql import ENTRIES, LISTED_MUTUAL, PROFILES

ID_LIST = "coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '')"

OLDEST_FRIEND_CTES = f"""{ENTRIES}, {PROFILES}, oldest AS (
    SELECT e.user_id, max(age) AS max_friend_age
    FROM entries e JOIN profiles p ON p.user_id = e.friend_id WHERE age IS NOT NULL GROUP BY ALL
), top_users AS (
    SELECT * FROM oldest ORDER BY max_friend_age DESC, user_id LIMIT {TOP_COUNT}
)"""

TWO_USER_MUTUAL_CTES = f"""{ENTRIES}, shared AS (
    SELECT friend_id FROM entries WHERE user_id = {USER_A}
    INTERSECT SELECT friend_id FROM entries WHERE user_id = {USER_B}
)"""

_PAIR_LINE = "'(' || user_a || ',' || user_b || ')   ' || mutual_friends"

MUTUAL_FRIENDS_ALL = f"""
WITH {LISTED_MUTUAL}
SELECT user_a, user_b, {ID_LIST} AS mutual_friends, {_PAIR_LINE} AS line
FROM listed_mutual GROUP BY user_a, user_b
"""

MUTUAL_FRIENDS_FOR_PAIRS = f"""
WITH {LISTED_MUTUAL}, wanted AS (
    SELECT DISTINCT least(x, y) AS user_a, greatest(x, y) AS user_b
    FROM (VALUES {", ".join(map(str, DEFAULT_PAIRS))}) v(x, y)
)
SELECT user_a, user_b, {ID_LIST} AS mutual_friends, {_PAIR_LINE} AS line
FROM listed_pairs JOIN wanted USING (user_a, user_b) LEFT JOIN listed_mutual USING (user_a, user_b)
GROUP BY user_a, user_b
"""

MUTUAL_FRIENDS_OF = f"""
WITH {TWO_USER_MUTUAL_CTES}
SELECT {USER_A}::BIGINT AS user_a, {USER_B}::BIGINT AS user_b, {ID_LIST} AS mutual_friends,
       user_a || ', ' || user_b || chr(9) || '(' || mutual_friends || ')' AS line
FROM shared
"""

MUTUAL_FRIEND_DETAILS = f"""
WITH {TWO_USER_MUTUAL_CTES}, {PROFILES}, details AS (
    SELECT user_id, concat(name, ':', dob_raw) AS entry
    FROM profiles JOIN shared ON user_id = friend_id
)
SELECT {USER_A}::BIGINT AS user_a, {USER_B}::BIGINT AS user_b, count(*) AS entry_count,
       concat(user_a, ' ', user_b, chr(9),
              '[', string_agg(entry, ', ' ORDER BY user_id, entry), ']') AS line
FROM details
"""

TOP_USERS_BY_OLDEST_FRIEND = f"""
WITH {OLDEST_FRIEND_CTES}
SELECT user_id, street, city, state, max_friend_age,
       concat('(', user_id, ',(', street, ',', city, ',', state, '),', max_friend_age, '.0)')
           AS line
FROM top_users JOIN profiles USING (user_id)
"""

STAGED_TOP_USERS = f"""
WITH {OLDEST_FRIEND_CTES}
SELECT user_id, street, city, state, max_friend_age, (SELECT count(*) FROM oldest) AS staged_users
FROM top_users JOIN profiles USING (user_id)
"""

ALL_REPORT_LINES = f"""
SELECT 'mutual_friends_all' AS report,
       row_number() OVER (ORDER BY user_a, user_b) AS line_number, line
FROM ({MUTUAL_FRIENDS_ALL})
UNION ALL SELECT 'mutual_friends_for_pairs', row_number() OVER (ORDER BY user_a, user_b), line
FROM ({MUTUAL_FRIENDS_FOR_PAIRS})
UNION ALL SELECT 'mutual_friends_of', 1, line FROM ({MUTUAL_FRIENDS_OF})
UNION ALL SELECT 'mutual_friend_details', 1, line FROM ({MUTUAL_FRIEND_DETAILS})
UNION ALL SELECT 'top_users_by_oldest_friend', row_number() OVER (ORDER BY user_id, line), line
FROM ({TOP_USERS_BY_OLDEST_FRIEND})
"""

_FROM_STORED_LISTS = ALL_REPORT_LINES.replace(
    ENTRIES, " entries AS (FROM stored_entries)"
)
_FROM_STORED_TABLES = _FROM_STORED_LISTS.replace(
    PROFILES, " profiles AS (FROM stored_profiles)"
)

REPORT_LINES_AFTER_CHANGES = f"""
WITH stored_entries AS MATERIALIZED (SELECT user_id, friend_id FROM ({MERGED_ENTRIES})),
people AS (
    SELECT *, CASE WHEN regexp_full_match(dob_raw, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                   THEN try_strptime(dob_raw, '%m/%d/%Y') END AS born
    FROM ({MERGED_PROFILES})
), stored_profiles AS MATERIALIZED (
    SELECT user_id,
           translate(COLUMNS('^(name|street|city|state|dob_raw)$'), chr(13) || chr(10), '  '),
           CASE WHEN year(born) > 0 THEN {POST_CHANGES_DATE.year} - year(born)
               - (strftime(born, '%m%d') > '{POST_CHANGES_DATE:%m%d}')::INT END AS age
    FROM people
)
FROM ({_FROM_STORED_TABLES})
"""
