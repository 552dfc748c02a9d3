"""DuckDB reference queries for the individual stage jobs."""

from kithgraph.plans.defaults import MAX_IDS_PER_PART, USER_A
from kithgraph.plans.loading_sql import FRIEND_PAIRS, TYPED_PROFILES
from kithgraph.plans.reports_sql import ID_LIST, OLDEST_FRIEND_CTES
from kithgraph.plans.requests_sql import (
    MUTUAL_FRIEND_DETAILS_FOR_REQUESTS,
    MUTUAL_FRIENDS_FOR_REQUESTS,
    REQUESTED_MUTUAL,
)
from kithgraph.sources.dataset_sql import (
    ENTRIES,
    FRIENDSHIPS,
    LISTED_MUTUAL,
    PROFILES,
    REQUESTED_PAIRS,
)

VALID_ADJACENCY_LINES = f"WITH {ENTRIES} SELECT line, user_id FROM good_lines"

FRIEND_EDGES = f"WITH {ENTRIES} SELECT user_id, friend_id FROM entries"

FRIENDS_OF = f"WITH {ENTRIES} SELECT friend_id FROM entries WHERE user_id = {USER_A}"

_PART_INDEX = f"((row_number() OVER (PARTITION BY user_id ORDER BY friend_id) - 1) // {MAX_IDS_PER_PART})::INT"

_SELECT_LIST_PARTS = f"""
SELECT user_id, part, count(*) AS friend_count, {ID_LIST} AS friends
FROM (SELECT *, {_PART_INDEX} AS part FROM listed) GROUP BY user_id, part
"""

FRIEND_SETS = f"WITH {FRIENDSHIPS}, listed AS (FROM friends) {_SELECT_LIST_PARTS}"

FRIEND_LIST_PARTS = f"WITH {ENTRIES}, listed AS (FROM entries) {_SELECT_LIST_PARTS}"

LISTERS = f"""
WITH {ENTRIES}, listed (friend_id, user_id) AS (FROM entries)
SELECT user_id, part, friend_count AS lister_count, friends AS listers FROM ({_SELECT_LIST_PARTS})
"""

SORTED_PAIRS = (
    f"WITH {LISTED_MUTUAL} SELECT user_a, user_b FROM listed_pairs ORDER BY ALL"
)

REQUESTED_FRIEND_PAIRS = f"""
WITH {REQUESTED_PAIRS}
SELECT * FROM ({FRIEND_PAIRS}) SEMI JOIN requested_pairs USING (user_a, user_b)
"""

LISTED_AND_LINKED_IDS = f"""
WITH {ENTRIES}, {FRIENDSHIPS} SELECT friend_id FROM entries INTERSECT SELECT friend_id FROM friends
"""

REQUESTED_MUTUAL_FRIENDS = f"WITH {REQUESTED_MUTUAL} SELECT * FROM requested_mutual"

LEGACY_INTERSECTIONS = f"""
WITH {LISTED_MUTUAL}, joined AS (
    SELECT user_a AS a, user_b AS b, a_lists, b_lists, {ID_LIST} AS shared
    FROM listed_pairs LEFT JOIN listed_mutual USING (user_a, user_b) GROUP BY ALL
), listed AS (
    FROM entries WHERE user_id IN (SELECT if(a_lists, a, b) FROM joined WHERE a_lists <> b_lists)
)
SELECT least(a::VARCHAR, b::VARCHAR)::BIGINT AS user_a,
       greatest(a::VARCHAR, b::VARCHAR)::BIGINT AS user_b,
       CASE WHEN a_lists AND b_lists THEN shared END AS mutual_friends,
       CASE WHEN NOT b_lists THEN a WHEN NOT a_lists THEN b END AS sole_lister, NULL::INT AS part
FROM joined
UNION ALL SELECT NULL, NULL, friends, user_id, part FROM ({_SELECT_LIST_PARTS})
"""

PAIRS_WITH_MUTUAL_FRIENDS = f"""
SELECT * EXCLUDE (are_friends) FROM ({MUTUAL_FRIENDS_FOR_REQUESTS}) WHERE mutual_count > 0
"""

USER_ADDRESSES = f"WITH {PROFILES} SELECT user_id, street, city, state FROM profiles"

USER_LABELS = (
    f"WITH {PROFILES} SELECT user_id, concat(name, ':', dob_raw) AS label FROM profiles"
)

LISTED_PROFILES = f"""
WITH {ENTRIES} SELECT * FROM ({TYPED_PROFILES}) WHERE user_id IN (SELECT friend_id FROM entries)
"""

FRIEND_AGES = f"""
WITH {ENTRIES}, {PROFILES}
SELECT e.user_id, friend_id, max(age) AS age
FROM entries e JOIN profiles p ON p.user_id = friend_id WHERE age IS NOT NULL GROUP BY ALL
"""

OLDEST_FRIEND_AGE = f"WITH {OLDEST_FRIEND_CTES} SELECT * FROM oldest ORDER BY max_friend_age DESC, user_id"

TOP_K_USERS = f"WITH {OLDEST_FRIEND_CTES} SELECT * FROM top_users"

OLDEST_WITH_ADDRESSES = f"""
WITH {OLDEST_FRIEND_CTES}
SELECT user_id, street, city, state, max_friend_age FROM oldest JOIN profiles USING (user_id)
"""

PAIR_LINES = f"""
SELECT user_a, user_b, printf('(%d,%d)   %s', user_a, user_b, mutual_friends) AS line
FROM ({PAIRS_WITH_MUTUAL_FRIENDS})
"""

TWO_USER_LINES = f"""
SELECT user_a, user_b, printf('%d, %d%s(%s)', user_a, user_b, chr(9), mutual_friends) AS line
FROM ({MUTUAL_FRIENDS_FOR_REQUESTS})
"""

DETAIL_LINES = f"""
WITH {REQUESTED_PAIRS}, details AS (
    SELECT *, concat(name, ':', dob_raw) AS entry FROM ({MUTUAL_FRIEND_DETAILS_FOR_REQUESTS})
)
SELECT user_a, user_b, count(entry) AS entry_count,
       concat(user_a, ' ', user_b, chr(9),
              '[', string_agg(entry, ', ' ORDER BY friend_id, entry), ']') AS line
FROM requested_pairs LEFT JOIN details USING (user_a, user_b) GROUP BY user_a, user_b
"""

TOP_USER_LINES = f"""
SELECT user_id,
       concat('(', user_id, ',(', street, ',', city, ',', state, '),', max_friend_age, '.0)')
           AS line
FROM ({OLDEST_WITH_ADDRESSES})
"""

RENUMBERED_LINES = """
SELECT row_number() OVER (ORDER BY l.line_no) AS line_no, line FROM adjacency_lines l
"""
