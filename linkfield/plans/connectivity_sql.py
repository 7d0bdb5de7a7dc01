"""DuckDB reference SQL for the connectivity queries that can be expressed as recursive CTEs."""

from linkfield.plans.inputs_sql import EDGE_ROWS

WEAK_COMPONENTS = f"""
WITH RECURSIVE {EDGE_ROWS},
links AS (FROM edges UNION SELECT dst, src FROM edges),
pieces(account_id, component_id) USING KEY (account_id) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT dst, min(changed.component_id)
    FROM pieces changed JOIN links ON src = changed.account_id
    JOIN recurring.pieces known ON known.account_id = dst
    WHERE changed.component_id < known.component_id GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM pieces
"""

HOP_DISTANCE = f"""
WITH RECURSIVE {EDGE_ROWS},
reached(account_id, hops, source_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id FROM watched_accounts
    WHERE account_id IN (SELECT unnest([src, dst]) FROM edges)
    UNION ALL
    SELECT dst, min(hops) + 1, min(source_id) FROM reached JOIN edges ON src = account_id
    WHERE dst NOT IN (SELECT account_id FROM recurring.reached) GROUP BY dst
)
SELECT * FROM reached
"""
