"""DuckDB SQL that computes the final results of the streaming queries."""

from linkfield.plans.inputs_sql import (
    CHANGES,
    EDGE_ROWS,
    HOTSPOT_CENTERS,
    LOCATIONS,
    POINTS,
    TOKEN_EDGES,
    nearest_center_sql,
)

STREAM_FOLLOWER_COUNT = f"""
WITH {TOKEN_EDGES} SELECT dst AS account_id, count(*) AS followers FROM edges GROUP BY dst
"""

STREAM_DAILY_FOLLOW_ACTIVITY = f"""
WITH {CHANGES}
SELECT dst AS account_id, changed_at::DATE AS change_day,
    count(*) FILTER (kind = 'follow') AS follows,
    count(*) FILTER (kind = 'unfollow') AS unfollows,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM changes GROUP BY ALL
"""

STREAM_EDGE_STATE = f"""
WITH {CHANGES}
SELECT src, dst, w.kind = 'follow' AS is_following, w.change_id, count(*) AS changes
FROM winners w JOIN changes USING (src, dst) GROUP BY ALL
"""

STREAM_TRIANGLE_CLOSURES = f"""
WITH {EDGE_ROWS}, {CHANGES},
graph AS (
    SELECT src, dst, min(change_id) AS change_id
    FROM changes ANTI JOIN edges USING (src, dst) WHERE kind = 'follow' GROUP BY ALL
    UNION SELECT src, dst, NULL FROM edges
)
SELECT a.src AS x, b.src AS y, c.src AS z,
    list_count([a.change_id, b.change_id, c.change_id])::INTEGER AS new_edges,
    greatest(a.change_id, b.change_id, c.change_id) AS change_id
FROM graph a JOIN graph b ON b.src = a.dst JOIN graph c ON c.src = b.dst AND c.dst = a.src
WHERE x < y AND x < z AND y <> z AND new_edges > 0
"""

STREAM_INCIDENT_ASSIGNMENT = f"""
WITH {LOCATIONS}, {HOTSPOT_CENTERS}
SELECT line_id, lat, lon, cluster_no FROM {nearest_center_sql("locations", "centers", "line_id")}
"""

STREAM_CLUSTER_WEEKLY_COUNTS = f"""
WITH {POINTS}, {HOTSPOT_CENTERS}
SELECT window_start, cluster_no, count(*) AS points, avg(sq_dist) AS mean_sq_dist
FROM (
    SELECT *, occurred_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM {nearest_center_sql("points", "centers")} WHERE occurred_at IS NOT NULL
)
GROUP BY ALL
"""

STREAM_KMEANS = f"""
WITH RECURSIVE {POINTS}, {HOTSPOT_CENTERS},
dated AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('quarter', occurred_at)) AS due
    FROM points WHERE occurred_at IS NOT NULL
),
learned(step, k, cluster_no, lat, lon, points) AS (
    SELECT 1, k, cluster_no, lat, lon, 0::BIGINT FROM centers
    UNION ALL
    SELECT step + 1, k, cluster_no,
        coalesce((lat * points + lat_sum) / (points + added), lat),
        coalesce((lon * points + lon_sum) / (points + added), lon),
        points + coalesce(added, 0)
    FROM learned LEFT JOIN (
        SELECT cluster_no, count(*) AS added, sum(lat) AS lat_sum, sum(lon) AS lon_sum
        FROM {nearest_center_sql("(FROM dated WHERE due IN (SELECT step FROM learned))", "learned")}
        GROUP BY cluster_no
    ) USING (cluster_no)
    WHERE step <= (SELECT max(due) FROM dated)
)
SELECT cluster_no, lat, lon, points FROM learned QUALIFY step = max(step) OVER ()
"""
