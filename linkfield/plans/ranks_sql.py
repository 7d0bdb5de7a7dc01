"""The PageRank queries in DuckDB SQL."""

from linkfield.plans.inputs_sql import CYCLE_ROTATIONS, DEGREES, EDGE_ROWS, SAVED_STATE


def _pagerank_iterations_sql(
    loop_condition: str, teleport_condition: str = "true"
) -> str:
    """Build the CTEs ``steps`` (all iterations while ``loop_condition`` holds) and ``ranks`` (the last)."""
    return f"""
    RECURSIVE {EDGE_ROWS}, {DEGREES},
    nodes AS (
        SELECT *, listed / sum(listed) OVER () AS weight
        FROM (SELECT *, (({teleport_condition}) IS TRUE)::INTEGER AS listed FROM degrees)
        QUALIFY sum(listed) OVER () > 0
    ),
    steps(round_no, account_id, inflow, dangling_mass, pagerank, rank_change) AS (
        SELECT 0, account_id, 0::DOUBLE, 0::DOUBLE, weight, 'infinity'::DOUBLE FROM nodes
        UNION ALL
        SELECT round_no + 1, account_id, received, dangling, new_rank,
            sum(abs(new_rank - pagerank)) OVER ()
        FROM (
            SELECT round_no, account_id, pagerank, coalesce(sent, 0) AS received,
                sum(if(out_degree = 0, pagerank, 0)) OVER () AS dangling,
                0.15 * weight + 0.85 * (received + dangling * weight) AS new_rank
            FROM steps JOIN nodes USING (account_id)
            LEFT JOIN (
                SELECT dst, sum(pagerank / out_degree) AS sent
                FROM steps JOIN nodes USING (account_id) JOIN edges ON src = account_id GROUP BY dst
            ) ON dst = account_id
            WHERE {loop_condition}
        )
    ),
    ranks AS (FROM steps JOIN nodes USING (account_id) QUALIFY round_no = max(round_no) OVER ())
    """


def _successor_iteration_sql(input_cte: str, output_cte: str) -> str:
    return f"""
    {output_cte} AS (
        SELECT s.node, s.next_node, (0.15 + 0.85 * (
            SELECT coalesce(sum(pagerank), 0) FROM {input_cte} d ANTI JOIN {input_cte} n ON n.node = d.next_node
        )) / count(*) OVER () + 0.85 * coalesce(sum(f.pagerank), 0) AS pagerank
        FROM {input_cte} s LEFT JOIN {input_cte} f ON f.next_node = s.node GROUP BY s.node, s.next_node
    )
    """


TWO_SUCCESSOR_ITERATIONS = f"""
{_successor_iteration_sql("state_0", "state_1")}, {_successor_iteration_sql("state_1", "state_2")}
SELECT * FROM state_2
"""

PAGERANK_CHAIN_JOB = f"""
WITH links AS (SELECT DISTINCT unnest(range(head, head + 99)) AS src FROM chain_heads),
state_0 AS (
    SELECT node, src + 1 AS next_node, 1 / count(*) OVER () AS pagerank
    FROM (SELECT DISTINCT unnest([src, src + 1]) AS node FROM links) LEFT JOIN links ON src = node
),
{TWO_SUCCESSOR_ITERATIONS}
"""

PAGERANK_RESUME_JOB = f"WITH {SAVED_STATE}, {TWO_SUCCESSOR_ITERATIONS}"

PAGERANK_ROUND_JOB = f"WITH {_pagerank_iterations_sql('round_no < 1')} SELECT account_id, inflow, pagerank FROM ranks"

PAGERANK_CONVERGED = f"""
WITH {_pagerank_iterations_sql("rank_change > 0.0001")} SELECT account_id, pagerank, round_no AS rounds FROM ranks
"""

PAGERANK_MASS_TRACE = f"""
WITH {_pagerank_iterations_sql("round_no < 10")}
SELECT round_no, max(dangling_mass) AS dangling_mass, sum(pagerank) AS total_rank,
    max(pagerank) AS top_rank, if(max(rank_change) < 1e-9, 0, max(rank_change)) AS rank_change
FROM steps WHERE round_no > 0 GROUP BY round_no
"""

PAGERANK_CONTRIBUTIONS = f"""
WITH {_pagerank_iterations_sql("round_no < 2")}
SELECT *, contribution / sum(contribution) OVER (PARTITION BY dst) AS inflow_share
FROM (
    SELECT src, dst, sum(pagerank / out_degree) AS contribution
    FROM edges JOIN ranks ON account_id = src GROUP BY ALL
)
"""

PAGERANK_PERSONALIZED = f"""
WITH {_pagerank_iterations_sql("round_no < 10", "account_id IN (SELECT account_id FROM watched_accounts)")}
SELECT account_id, pagerank FROM ranks
"""

INFLUENCE_REPORT = f"""
WITH {_pagerank_iterations_sql("round_no < 10")}, {CYCLE_ROTATIONS}
SELECT account_id,
    (row_number() OVER (ORDER BY printf('%.8e', pagerank)::DOUBLE DESC, account_id))::INTEGER AS place,
    pagerank, in_degree AS followers, rank() OVER (ORDER BY in_degree DESC) AS follower_place,
    (SELECT count(*) FROM rotations WHERE x = account_id) AS triangles
FROM ranks QUALIFY place <= 100
"""

WATCHED_ACCOUNT_LOOKUP = f"""
WITH {_pagerank_iterations_sql("round_no < 2")}
SELECT DISTINCT account_id, coalesce(in_degree, 0) AS in_degree,
    coalesce(out_degree, 0) AS out_degree, pagerank
FROM watched_accounts LEFT JOIN ranks USING (account_id) WHERE account_id IS NOT NULL
"""
