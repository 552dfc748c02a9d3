"""DuckDB reference queries for the tie strength and network structure jobs."""

from kithgraph.plans.defaults import TOP_COUNT
from kithgraph.sources.dataset_sql import FRIENDSHIPS, LINKED_MUTUAL

_DATED_FRIENDSHIPS = """
dated AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           make_timestamp(epoch_us(min(linked_at))) AS since
    FROM friend_links WHERE user_id <> friend_id AND linked_at IS NOT NULL GROUP BY ALL
), dated_friends(user_id, friend_id, since) AS (
    FROM dated UNION ALL SELECT user_b, user_a, since FROM dated
)"""

FRIEND_SUGGESTIONS = f"""
WITH {FRIENDSHIPS}, candidates AS (
    SELECT x.user_id, y.friend_id, count(*) AS mutual_count
    FROM friends x JOIN friends y ON y.user_id = x.friend_id
    WHERE x.user_id <> y.friend_id GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id)::INT
           AS rank_no,
       friend_id AS suggested_id, mutual_count
FROM candidates ANTI JOIN friends USING (user_id, friend_id) QUALIFY rank_no <= {TOP_COUNT}
"""

SUGGESTION_BACKTEST = f"""
WITH {FRIENDSHIPS}, adds AS (
    SELECT user_id, friend_id FROM friend_changes
    WHERE user_id <> friend_id AND changed_at IS NOT NULL AND change_type = 'add'
      AND user_id IN (SELECT user_id FROM friends) AND friend_id IN (SELECT user_id FROM friends)
), new_friends AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS made
    FROM ((FROM adds UNION SELECT friend_id, user_id FROM adds) EXCEPT FROM friends)
), strangers AS (
    SELECT t.user_id, c.user_id AS friend_id, friend_count
    FROM (SELECT DISTINCT user_id FROM new_friends) t JOIN friend_counts c ON t.user_id <> c.user_id
), suggested (method, user_id, friend_id, rank_no) AS (
    SELECT 'mutual', user_id, suggested_id, rank_no FROM ({FRIEND_SUGGESTIONS})
    UNION ALL SELECT 'popular', user_id, friend_id,
        row_number() OVER (PARTITION BY user_id ORDER BY friend_count DESC, friend_id)
    FROM strangers ANTI JOIN friends USING (user_id, friend_id)
), found AS (FROM suggested JOIN new_friends USING (user_id, friend_id)),
totals AS (
    SELECT m.method, k::INT AS k, count(made) AS hits, coalesce(sum(1 / made), 0) AS shares
    FROM (VALUES ('mutual'), ('popular')) m (method) CROSS JOIN range(1, {TOP_COUNT + 1}) r (k)
    LEFT JOIN found f ON f.method = m.method AND rank_no <= k GROUP BY ALL
)
SELECT method, k, tested_users, hits, hits / nullif(k * tested_users, 0) AS precision_at_k,
       shares / nullif(tested_users, 0) AS recall_at_k
FROM totals, (SELECT count(DISTINCT user_id) AS tested_users FROM new_friends)
"""

TIE_STRENGTH = f"""
WITH {LINKED_MUTUAL}, scores AS (
    SELECT user_a, user_b, count(friend_id) AS mutual_count,
           coalesce(sum(1 / ln(friend_count)), 0) AS rarity_score
    FROM friendships LEFT JOIN linked_mutual USING (user_a, user_b)
    LEFT JOIN friend_counts ON user_id = friend_id GROUP BY ALL
)
SELECT user_a, user_b, mutual_count,
       if(mutual_count = 0, 0, mutual_count / (a.friend_count + b.friend_count - 2 - mutual_count))
           AS overlap,
       rarity_score
FROM scores JOIN friend_counts a ON a.user_id = user_a JOIN friend_counts b ON b.user_id = user_b
"""

CLOSEST_FRIENDS = f"""
WITH {LINKED_MUTUAL}, counts(user_id, friend_id, mutual_count) AS (
    SELECT user_a, user_b, count(*) FROM linked_mutual GROUP BY ALL
    UNION ALL SELECT user_b, user_a, count(*) FROM linked_mutual GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id)::INT
           AS rank_no,
       friend_id, mutual_count
FROM counts QUALIFY rank_no <= 3
"""

USER_CLUSTERING = f"""
WITH {LINKED_MUTUAL}
SELECT user_id, friend_count, count(friend_id) AS triangles,
       if(friend_count = 1, 0, triangles / (friend_count * (friend_count - 1) / 2)) AS clustering
FROM friend_counts LEFT JOIN linked_mutual ON friend_id = user_id GROUP BY user_id, friend_count
"""

DEGREE_DISTRIBUTION = f"""
WITH {FRIENDSHIPS}
SELECT friend_count, count(*) AS user_count,
       sum(count(*)) OVER (ORDER BY friend_count DESC) / sum(count(*)) OVER () AS share_at_least
FROM friend_counts GROUP BY friend_count
"""

GRAPH_SUMMARY = f"""
WITH {LINKED_MUTUAL}
SELECT count(*) AS user_count, (SELECT count(*) FROM friendships) AS friendships,
       (SELECT count(*) // 3 FROM linked_mutual) AS triangles,
       (SELECT count(*) FROM linked_mutual)
           / nullif(sum(friend_count * (friend_count - 1) / 2), 0) AS transitivity,
       (SELECT if(var_pop(a.friend_count) > 0, corr(a.friend_count, b.friend_count), NULL)
        FROM friends f JOIN friend_counts a ON a.user_id = f.user_id
        JOIN friend_counts b ON b.user_id = f.friend_id) AS assortativity
FROM friend_counts
"""

TRIADIC_CLOSURE_BY_MONTH = f"""
WITH {_DATED_FRIENDSHIPS}, candidates AS MATERIALIZED (
    SELECT d.*, f.friend_id FROM dated d
    LEFT JOIN dated_friends f ON f.user_id = user_b AND f.since < d.since
), counted AS (
    SELECT user_a, user_b, c.since, count(*) FILTER (f.since < c.since) AS prior_mutual
    FROM candidates c
    LEFT JOIN dated_friends f ON f.user_id = user_a AND f.friend_id = c.friend_id GROUP BY ALL
)
SELECT date_trunc('month', since)::DATE AS month_start, count(*) AS new_friendships,
       count(*) FILTER (prior_mutual > 0) AS with_prior_mutual,
       avg(prior_mutual) AS mean_prior_mutual
FROM counted GROUP BY ALL
"""

NETWORK_GROWTH = f"""
WITH {_DATED_FRIENDSHIPS}, starts AS (
    SELECT since, false AS is_user FROM dated
    UNION ALL SELECT min(since), true FROM dated_friends GROUP BY user_id
), monthly AS (
    SELECT date_trunc('month', since)::DATE AS month_start, count(*) FILTER (is_user) AS new_users,
           count(*) FILTER (NOT is_user) AS new_friendships
    FROM starts GROUP BY ALL
)
SELECT *, sum(new_users) OVER (ORDER BY month_start)::BIGINT AS total_users,
       sum(new_friendships) OVER (ORDER BY month_start)::BIGINT AS total_friendships
FROM monthly
"""
