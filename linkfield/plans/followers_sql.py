"""DuckDB reference SQL for the follower queries."""

from linkfield.plans.inputs_sql import DEGREES, EDGE_ROWS, SIMPLE_EDGES, TOKEN_EDGES


def _pagination_sql(account_col: str, neighbour_col: str, output_col: str) -> str:
    return f"""
    WITH {EDGE_ROWS},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {account_col} ORDER BY {neighbour_col}) AS n
        FROM (SELECT DISTINCT * FROM edges)
    )
    SELECT {account_col} AS account_id, ((n - 1) // 500 + 1)::INTEGER AS page_no,
        list({neighbour_col} ORDER BY {neighbour_col}) AS {output_col}
    FROM numbered GROUP BY ALL
    """


FOLLOWER_RANKING_JOB = f"""
WITH {TOKEN_EDGES}
SELECT dst AS account_id, count(*) AS followers,
    row_number() OVER (ORDER BY count(*) DESC, dst) AS place,
    row_number() OVER (ORDER BY count(*)::VARCHAR DESC, dst) AS text_place
FROM edges GROUP BY dst
"""

FOLLOWER_COUNT_LINE_JOB = """
SELECT CASE WHEN len(fields) = 2 THEN fields[2] END AS account, count(*) AS followers
FROM (SELECT string_split(rtrim(line, ','), ',') AS fields FROM edge_lines)
GROUP BY ALL
"""

FOLLOWER_COUNT_TOKEN_JOB = """
SELECT fields[2] AS account, count(*) AS followers
FROM (SELECT string_split(rtrim(unnest(string_split(line, ' ')), ','), ',') AS fields FROM edge_lines)
WHERE len(fields) >= 2 GROUP BY ALL
"""

FOLLOWER_COUNT = f"""
WITH {EDGE_ROWS}
SELECT dst AS account_id, count(*) AS followers, count(DISTINCT src) AS distinct_followers
FROM edges GROUP BY dst
"""

TOP_FOLLOWED = f"""
WITH {EDGE_ROWS}
SELECT dst AS account_id, (row_number() OVER (ORDER BY count(*) DESC, dst))::INTEGER AS place,
    count(*) AS followers, count(*) / (SELECT count(*) FROM edges) AS edge_share
FROM edges GROUP BY dst QUALIFY place <= 100
"""

ACCOUNT_DEGREES = f"""
WITH {EDGE_ROWS}, {DEGREES}
SELECT *, (SELECT count(*) FROM edges WHERE src = account_id AND dst = account_id) AS self_follows
FROM degrees
"""

DEGREE_DISTRIBUTION = f"""
WITH {EDGE_ROWS}, {DEGREES}
SELECT direction, degree, count(*) AS accounts,
    (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS accounts_at_least
FROM (
    SELECT 'in' AS direction, in_degree AS degree FROM degrees
    UNION ALL SELECT 'out', out_degree FROM degrees
)
GROUP BY direction, degree
"""

ONE_SIDED_ACCOUNTS = f"""
WITH {EDGE_ROWS}
SELECT dst AS account_id, 'dangling' AS kind, count(*) AS edges
FROM edges WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
UNION ALL
SELECT src, 'unfollowed', count(*) FROM edges WHERE src NOT IN (SELECT dst FROM edges) GROUP BY src
"""

ADJACENCY_LISTS = f"""
WITH {EDGE_ROWS}
SELECT src AS account_id, list(dst ORDER BY dst) AS followees, count(*) AS out_degree
FROM edges GROUP BY src
"""

FOLLOWER_PAGES = _pagination_sql("dst", "src", "follower_ids")

FOLLOWEE_PAGES = _pagination_sql("src", "dst", "followee_ids")

MUTUAL_FOLLOWS = """
SELECT src AS account_a, dst AS account_b FROM follow_edges WHERE src < dst
INTERSECT SELECT dst, src FROM follow_edges
"""

AUDIENCE_OVERLAP = f"""
WITH {SIMPLE_EDGES},
watched AS (
    SELECT *, count(*) OVER (PARTITION BY dst) AS followers FROM simple_edges
    WHERE dst IN (SELECT account_id FROM watched_accounts)
)
SELECT a.dst AS account_a, b.dst AS account_b, count(*) AS common_followers,
    count(*) / (max(a.followers + b.followers) - count(*)) AS jaccard
FROM watched a JOIN watched b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst
"""
