"""The path queries in DuckDB SQL."""

from linkfield.plans.inputs_sql import EDGE_ROWS, SIMPLE_EDGES

TWO_PATH_LIST = f"""
WITH {EDGE_ROWS}
SELECT a.src AS x, a.dst AS y, b.dst AS z
FROM edges a JOIN edges b ON b.src = a.dst WHERE a.src <> b.dst
"""

TWO_PATH_VOLUME = f"""
WITH {EDGE_ROWS}
SELECT a.dst AS account_id, count(*) AS all_paths,
    count(*) FILTER (a.src = b.dst) AS returning_paths,
    count(*) FILTER (a.src <> b.dst) AS onward_paths
FROM edges a JOIN edges b ON b.src = a.dst GROUP BY a.dst
"""

OPEN_PAIRS = f"""
WITH {SIMPLE_EDGES}
FROM (
    SELECT a.src, b.dst, count(*) AS paths
    FROM simple_edges a JOIN simple_edges b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY ALL
) ANTI JOIN simple_edges USING (src, dst)
"""

FOLLOW_SUGGESTIONS = f"""
SELECT src AS account_id, dst AS suggested_id, paths,
    (row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst))::INTEGER AS place
FROM ({OPEN_PAIRS}) QUALIFY place <= 5
"""

TWO_HOP_AUDIENCE = f"""
WITH {SIMPLE_EDGES}
SELECT dst AS account_id, count(*) FILTER (is_edge) AS followers, count(DISTINCT src) AS audience
FROM (
    SELECT src, dst, true AS is_edge FROM simple_edges
    UNION ALL
    SELECT a.src, b.dst, false FROM simple_edges a JOIN simple_edges b ON b.src = a.dst
)
WHERE src <> dst GROUP BY dst
"""
