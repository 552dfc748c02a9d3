"""DuckDB reference queries for the graph structure jobs that can be expressed in SQL."""

from kithgraph.plans.defaults import SOURCE_USER
from kithgraph.sources.dataset_sql import FRIENDSHIPS

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {FRIENDSHIPS}, labels(user_id, label) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM friend_counts
    UNION ALL
    SELECT f.friend_id, min(l.label)
    FROM labels l JOIN friends f USING (user_id)
    JOIN recurring.labels held ON held.user_id = f.friend_id
    WHERE l.label < held.label GROUP BY ALL
)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {FRIENDSHIPS}, reached(user_id, hops, via_id) USING KEY (user_id) AS (
    SELECT user_id, 0, NULL::BIGINT FROM friend_counts WHERE user_id = {SOURCE_USER}
    UNION ALL
    SELECT friend_id, min(hops) + 1, min(user_id) FROM reached JOIN friends USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY friend_id
)
SELECT * FROM reached
"""

PROXIMITY_TO_USER = f"""
WITH RECURSIVE {FRIENDSHIPS}, moves AS (
    SELECT user_id, friend_id, 0.85::DOUBLE / friend_count AS chance
    FROM friends JOIN friend_counts USING (user_id)
    UNION ALL SELECT user_id, {SOURCE_USER}, 0.15 FROM friend_counts
), walk(step, user_id, score) AS (
    SELECT 0, user_id, 1::DOUBLE FROM friend_counts WHERE user_id = {SOURCE_USER}
    UNION ALL
    SELECT step + 1, friend_id, sum(score * chance)
    FROM walk JOIN moves USING (user_id) WHERE step < 20 GROUP BY ALL
)
SELECT user_id, score FROM walk WHERE step = 20
"""

LABEL_COMMUNITIES = f"""
WITH RECURSIVE {FRIENDSHIPS}, voters AS (
    FROM friends UNION ALL SELECT user_id, user_id FROM friend_counts
), labels(step, user_id, label) AS (
    SELECT 0, user_id, user_id FROM friend_counts
    UNION ALL
    SELECT step + 1, friend_id, label FROM labels JOIN voters USING (user_id)
    WHERE step < 10 GROUP BY step, friend_id, label
    QUALIFY row_number() OVER (PARTITION BY friend_id ORDER BY count(*) DESC, label DESC) = 1
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step = 10
"""
