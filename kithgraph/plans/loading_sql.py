"""DuckDB SQL reference queries for the loading jobs."""

from kithgraph.plans.defaults import SNAPSHOT_DATE
from kithgraph.plans.reports_sql import ID_LIST
from kithgraph.sources.dataset_sql import ENTRIES, FRIENDSHIPS, LISTED_MUTUAL, PROFILES

FRIEND_SETS = f"""
WITH {ENTRIES}
SELECT user_id, count(*) AS friend_count, {ID_LIST} AS friends FROM entries GROUP BY user_id
"""

TYPED_PROFILES = f"""
WITH {PROFILES} SELECT user_id, name, street, city, state, dob_raw, birth_date FROM profiles
"""

FRIEND_LIST_LINES = f"""
WITH {FRIENDSHIPS}
SELECT user_id, count(*) AS friend_count, user_id || chr(9) || {ID_LIST} AS line
FROM friends GROUP BY user_id
"""

FRIEND_PAIRS = f"""
WITH {LISTED_MUTUAL}
SELECT user_a, user_b,
       CASE WHEN user_a = user_b THEN 'self' WHEN a_lists AND b_lists THEN 'both'
            WHEN a_lists THEN 'a' ELSE 'b' END AS listed_by
FROM listed_pairs
"""

FRIEND_PROFILES = f"""
WITH {ENTRIES}, {PROFILES}
SELECT e.user_id, friend_id, name, dob_raw FROM entries e JOIN profiles p ON p.user_id = friend_id
"""

USER_AGES = f"""
WITH {PROFILES}
SELECT user_id, age,
       CAST({SNAPSHOT_DATE.year} - year(birth_date) - (
           (month(birth_date), day(birth_date)) > ({SNAPSHOT_DATE.month - 1}, {SNAPSHOT_DATE.day})
       )::INT AS INT) AS legacy_age
FROM profiles WHERE birth_date IS NOT NULL
"""
