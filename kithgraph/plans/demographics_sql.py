"""DuckDB SQL reference queries for the demographics jobs."""

from kithgraph.plans.defaults import SNAPSHOT_DATE, TOP_COUNT
from kithgraph.plans.reports_sql import OLDEST_FRIEND_CTES
from kithgraph.sources.dataset_sql import ENTRIES, LISTED_MUTUAL, PROFILES

ENTRIES_WITH_AGE = f"""{ENTRIES}, {PROFILES}, aged_entries AS (
    SELECT e.user_id, friend_id, age AS friend_age
    FROM entries e JOIN current_profiles p ON p.user_id = friend_id WHERE age IS NOT NULL
)"""

OLDEST_FRIEND_RANKING = f"""
WITH {OLDEST_FRIEND_CTES}
SELECT *, row_number() OVER (ORDER BY max_friend_age DESC, user_id) AS rank_no FROM oldest
"""

STATE_TOP_USERS = f"""
WITH {ENTRIES_WITH_AGE}, oldest AS (
    SELECT user_id, max(friend_age) AS max_friend_age FROM aged_entries GROUP BY ALL
)
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY max_friend_age DESC, user_id)::INT AS rank_no,
       user_id, street, city, max_friend_age
FROM oldest JOIN current_profiles USING (user_id)
WHERE state IS NOT NULL QUALIFY rank_no <= {TOP_COUNT}
"""

FRIEND_AGE_STATS = f"""
WITH {ENTRIES_WITH_AGE}
SELECT user_id, count(*) AS aged_friends, min(friend_age) AS min_age, max(friend_age) AS max_age,
       avg(friend_age) AS mean_age, median(friend_age::DOUBLE) AS median_age
FROM aged_entries GROUP BY ALL
"""

AGE_MIXING = f"""
WITH {ENTRIES_WITH_AGE}, counted AS (
    SELECT age // 10 * 10 AS user_band, friend_age // 10 * 10 AS friend_band, count(*) AS entries
    FROM aged_entries JOIN current_profiles USING (user_id)
    WHERE user_id <> friend_id AND age >= 0 AND friend_age >= 0 GROUP BY ALL
)
SELECT *, entries / sum(entries) OVER (PARTITION BY user_band) AS share FROM counted
"""

STATE_CONNECTEDNESS = f"""
WITH {LISTED_MUTUAL}, {PROFILES}, residents AS (
    SELECT user_id, state, count(*) OVER (PARTITION BY state) AS n
    FROM current_profiles WHERE state IS NOT NULL
)
SELECT least(a.state, b.state) AS state_a, greatest(a.state, b.state) AS state_b,
       count(*) AS friendships,
       count(*) / max(if(a.state = b.state, a.n * (a.n - 1) / 2, a.n * b.n)) AS density
FROM listed_pairs JOIN residents a ON a.user_id = user_a JOIN residents b ON b.user_id = user_b
WHERE user_a < user_b GROUP BY ALL
"""

UPCOMING_BIRTHDAYS = f"""
WITH {ENTRIES}, {PROFILES}, week AS (
    SELECT DATE '{SNAPSHOT_DATE}' + n::INT AS birthday FROM range(7) r(n)
)
SELECT e.user_id, friend_id, name, birthday, (year(birthday) - year(birth_date))::INT AS turns
FROM entries e JOIN current_profiles p ON p.user_id = friend_id
JOIN week ON month(birthday) = month(birth_date) AND day(birthday) = day(birth_date)
WHERE e.user_id <> friend_id AND turns > 0
"""

PLACE_ROLLUP = f"""
WITH {ENTRIES}, {PROFILES}
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain,
       state, city, count(*) AS user_count, avg(coalesce(list_size, 0)) AS mean_list_size,
       avg(age) AS mean_age
FROM current_profiles LEFT JOIN list_sizes USING (user_id)
GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""

TOP_PAIRS = f"""
WITH {LISTED_MUTUAL}, {PROFILES}, ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, user_a, user_b)::INT AS rank_no,
           user_a, user_b, count(*) AS mutual_count
    FROM listed_mutual WHERE user_a < user_b GROUP BY user_a, user_b
)
SELECT ranked.*, a.name AS name_a, a.city AS city_a, b.name AS name_b, b.city AS city_b
FROM ranked LEFT JOIN current_profiles a ON a.user_id = user_a
LEFT JOIN current_profiles b ON b.user_id = user_b WHERE rank_no <= {TOP_COUNT}
"""

OLDEST_MUTUAL_FRIEND = f"""
WITH {LISTED_MUTUAL}, {PROFILES}
SELECT user_a, user_b, friend_id, name, age
FROM listed_mutual JOIN current_profiles ON user_id = friend_id
WHERE user_a < user_b AND age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_a, user_b ORDER BY birth_date, friend_id) = 1
"""

LOCAL_MUTUAL_FRIENDS = f"""
WITH {LISTED_MUTUAL}, {PROFILES}, neighbours AS MATERIALIZED (
    SELECT user_a, user_b, a.city, a.state
    FROM listed_pairs JOIN current_profiles a ON a.user_id = user_a
    JOIN current_profiles b ON b.user_id = user_b
    WHERE user_a < user_b AND a.city = b.city AND a.state = b.state
)
SELECT user_a, user_b, n.city, n.state, count(friend_id) AS mutual_count,
       count(*) FILTER (p.city = n.city AND p.state = n.state) AS local_count
FROM neighbours n LEFT JOIN listed_mutual USING (user_a, user_b)
LEFT JOIN current_profiles p ON p.user_id = friend_id GROUP BY ALL
"""
