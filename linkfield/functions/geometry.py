"""Geometry column expressions that treat ``lat`` and ``lon`` as planar coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this many centers the generated method would be too long for the JIT compiler.
MAX_UNROLLED_CENTERS = 16


def all_finite(*columns: str) -> Column:
    """Check that no value is null, NaN or infinite. Spark orders NaN above infinity."""
    return F.expr(" AND ".join(f"abs({name}) < double('Infinity')" for name in columns))


def nearest_center_expr(centers: str, max_centers: int) -> Column:
    """Return the center nearest to each row's position as ``struct(sq_dist, cluster_no)``.

    ``centers`` names an array column of up to ``max_centers`` structs ``(cluster_no, lat, lon)``.
    Structs compare field by field, so ties are broken by the lowest ``cluster_no``.
    """

    def candidate_sql(center: str) -> str:
        sq_dist = f"pow(lat - {center}.lat, 2) + pow(lon - {center}.lon, 2)"
        return f"named_struct('sq_dist', {sq_dist}, 'cluster_no', {center}.cluster_no)"

    if not 2 <= max_centers <= MAX_UNROLLED_CENTERS:
        return F.expr(
            f"array_min(transform({centers}, center -> {candidate_sql('center')}))"
        )
    # Lambdas are interpreted, whereas the unrolled form stays in whole-stage code generation.
    candidates = (
        f"if({i} < size({centers}), {candidate_sql(f'{centers}[{i}]')}, NULL)"
        for i in range(max_centers)
    )
    return F.expr(f"least({', '.join(candidates)})")
